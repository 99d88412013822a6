"""Pairwise model comparisons on the records that both models scored.

Only each model's latest score for a record is used, so a record reduces to a short array with one
entry per model, however often it was scored. Model pairs are generated and partially aggregated
in the task that holds the array, so they are never materialized or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.probability import is_binary, row_log_loss
from tabgrove.operators.evaluation import has_valid_loss
from tabgrove.operators.grouping import get_latest_per_key


def compare_paired_accuracy(
    scores: DataFrame, model_col: str, key: str, recency_cols: Sequence[str]
) -> DataFrame:
    """Return each model pair's correctness contingency table on shared records, and McNemar's statistic."""
    label = F.col("label")
    prediction = F.col("prediction")
    valid_df = scores.where(is_binary(label) & is_binary(prediction)).withColumn(
        "right", label == prediction
    )
    # Pre-aggregate records with identical per-model outcomes before exploding them into pairs.
    outcome_counts = (
        _collect_scores_per_record(valid_df, model_col, key, recency_cols, ["right"])
        .groupBy("entries")
        .count()
    )

    def count_where(a_correct: bool, b_correct: bool):
        matches = (F.col("a.right") == a_correct) & (F.col("b.right") == b_correct)
        return F.sum(F.when(matches, F.col("count")).otherwise(0))

    only_a = count_where(True, False)
    only_b = count_where(False, True)
    correct_diff = (only_a - only_b).cast("double")
    return _group_by_model_pair(_pairs(outcome_counts), model_col).agg(
        F.sum("count").alias("n"),
        count_where(True, True).alias("both_right"),
        only_a.alias("only_a_right"),
        only_b.alias("only_b_right"),
        count_where(False, False).alias("both_wrong"),
        (correct_diff / F.sum("count")).alias("accuracy_gap"),
        F.try_divide(correct_diff * correct_diff, only_a + only_b).alias("mcnemar"),
    )


def compare_ensemble_losses(
    scores: DataFrame, model_col: str, key: str, recency_cols: Sequence[str]
) -> DataFrame:
    """Return each model pair's log losses on shared records, and the log loss of their mean probability.

    A record counts as shared only if both models logged the same label for it.
    """
    record_scores = _collect_scores_per_record(
        scores.where(has_valid_loss()), model_col, key, recency_cols, ["label", "p0"]
    )
    label = F.col("a.label")
    mean_p0 = (F.col("a.p0") + F.col("b.p0")) / 2
    return _group_by_model_pair(
        _pairs(record_scores).where(label == F.col("b.label")), model_col
    ).agg(
        F.count("*").alias("n"),
        F.avg(row_log_loss(label, F.col("a.p0"))).alias("log_loss_a"),
        F.avg(row_log_loss(label, F.col("b.p0"))).alias("log_loss_b"),
        F.avg(row_log_loss(label, mean_p0)).alias("log_loss_blend"),
        F.avg(((mean_p0 < 0.5) == (label == 1)).cast("int")).alias("accuracy_blend"),
    )


def _collect_scores_per_record(
    scores: DataFrame,
    model_col: str,
    key: str,
    recency_cols: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each record scored by multiple models, collect each model's latest `values`, sorted by model name."""
    keyed_df = scores.where(F.col(key).isNotNull()).select(
        model_col, key, *recency_cols, *values
    )
    return (
        get_latest_per_key(keyed_df, [key, model_col], recency_cols)
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct(model_col, *values))).alias("entries")
        )
        .where(F.size("entries") > 1)
    )


def _pairs(records: DataFrame) -> DataFrame:
    later_entries = F.slice("entries", F.col("position") + 2, F.size("entries"))
    return records.select(
        "*", F.posexplode("entries").alias("position", "a")
    ).withColumn("b", F.explode(later_entries))


def _group_by_model_pair(pairs: DataFrame, model_col: str):
    return pairs.groupBy(
        F.col("a")[model_col].alias("model_a"), F.col("b")[model_col].alias("model_b")
    )

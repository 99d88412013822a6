"""Evaluation metrics for scored tables.

`normalize_scores` converts any scored table to a standard schema with the columns `label`,
`prediction`, `p0` and `p1`. The other functions here and in related modules expect that schema,
along with a list `by` of columns to group the results by.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.functions import metrics
from tabgrove.functions.probability import (
    class_probability,
    flipped_row_log_loss,
    in_confusion_cell,
    is_binary,
    is_correct,
    outcome,
    row_log_loss,
)
from tabgrove.functions.values import column, search_sorted
from tabgrove.operators.grouping import get_top_k_per_group
from tabgrove.runtime import union_all

# An approximate percentile is an observed score, with a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# Tolerance when checking that the two class probabilities sum to 1.
SUM_TOLERANCE = 1e-6


def normalize_scores(
    scored: DataFrame,
    label: str = "label",
    prediction: str = "prediction",
    probability: str = "probability",
) -> DataFrame:
    """Add `p0` and `p1`, and copy the given columns to `label` and `prediction`."""
    standard_cols = {"label": column(label), "prediction": column(prediction)}
    return with_probabilities(scored, probability).withColumns(standard_cols)


def with_probabilities(
    scored: DataFrame, probability: str = "probability"
) -> DataFrame:
    """Add the probabilities of class 0 and class 1 as `p0` and `p1`.

    The `probability` column is a classifier's vector or a logged array. For an array, only the first
    element is used, and it must be in [0, 1]; otherwise `p0` and `p1` are null.
    """
    probabilities = column(probability)
    if isinstance(scored.schema[probability].dataType, VectorUDT):
        probability_array = F.when(
            probabilities.isNotNull(), vector_to_array(probabilities)
        )
        p0 = probability_array[0]
        p1 = probability_array[1]
    else:
        p0 = class_probability(probabilities)
        p1 = 1 - p0
    return scored.withColumns({"p0": p0, "p1": p1})


def score_log_loss() -> Column:
    """Return the per-row log-loss of a normalized score, or null if it is undefined."""
    return row_log_loss(F.col("label"), F.col("p0"), F.col("p1"))


def has_valid_loss() -> Column:
    """Check that a normalized score has a defined loss: a label of 0 or 1 and a valid probability."""
    return F.col("label").isin(0, 1) & F.col("p0").isNotNull()


def with_outcomes(scores: DataFrame) -> DataFrame:
    """Add `outcome` (the confusion matrix cell) and `is_correct`. Neither is ever null."""
    label = F.col("label")
    prediction = F.col("prediction")
    return scores.withColumns(
        {
            "outcome": outcome(label, prediction),
            "is_correct": is_correct(label, prediction),
        }
    )


def filter_by_outcome(scores: DataFrame, *cells: str) -> DataFrame:
    """Filter scores to the given confusion matrix `cells`, in a way that allows predicate pushdown."""
    predicate = F.lit(False)
    for cell in cells:
        predicate |= in_confusion_cell(cell, F.col("label"), F.col("prediction"))
    return with_outcomes(scores.where(predicate))


def aggregate_counts_and_loss(
    scores: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the count and loss aggregates per group. Spark prunes any that are not used."""
    counts = metrics.count_aggregates(F.col("label"), F.col("prediction"))
    return scores.groupBy(*by).agg(*counts, *metrics.loss_aggregates(score_log_loss()))


def report(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix, accuracy, majority baseline, log-loss and Matthews correlation in one scan."""
    return aggregate_counts_and_loss(scores, by).select(
        *by, *metrics.classification_report_columns()
    )


def evaluate_models(
    models: Mapping[str, Transformer], labelled_df: DataFrame
) -> DataFrame:
    """Evaluate each model on the same data and return one report row per model."""
    reports = [
        report(normalize_scores(model.transform(labelled_df))).select(
            F.lit(name).alias("model"), "*"
        )
        for name, model in models.items()
    ]
    return union_all(reports)


def compare_losses(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare the log-loss with the class-prior baseline and with the loss when the classes are swapped."""
    label, loss = F.col("label"), score_log_loss()
    flipped_loss = flipped_row_log_loss(label, F.col("p0"))
    positive_rate = F.avg(F.when(loss.isNotNull(), label))
    return scores.groupBy(*by).agg(
        F.count(loss).alias("n"),
        F.avg(loss).alias("log_loss"),
        metrics.prior_log_loss(positive_rate).alias("prior_log_loss"),
        F.count(flipped_loss).alias("flipped_n"),
        F.avg(flipped_loss).alias("flipped_log_loss"),
    )


def calibration(
    scores: DataFrame, by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the predicted and observed rate of class 0, and the log-loss, per equal-width bin of p0."""
    bin_index = search_sorted(
        "p0", [i / num_bins for i in range(1, num_bins)], inclusive=True
    )
    return (
        scores.where(has_valid_loss())
        .groupBy(*by, bin_index.alias("band"))
        .agg(
            F.count("*").alias("n"),
            F.avg("p0").alias("mean_p0"),
            F.avg(1 - F.col("label")).alias("share_label_0"),
            F.avg(score_log_loss()).alias("log_loss"),
        )
    )


def compute_score_percentiles(
    scores: DataFrame, by: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of p0 for each true class, using fixed-size sketches."""
    percentiles = F.percentile_approx(
        "p0", [pct / 100 for pct in percents], PERCENTILE_ACCURACY
    )
    return (
        scores.where(has_valid_loss())
        .groupBy(*by, "label")
        .agg(F.count("*").alias("n"), percentiles.alias("values"))
        .select(*by, "label", "n", F.posexplode("values").alias("position", "p0"))
        .select(
            *by,
            "label",
            F.lit(list(percents))[F.col("position")].alias("pct"),
            "n",
            "p0",
        )
    )


def get_most_confident_errors(
    scores: DataFrame, by: Sequence[str], id_col: str, k: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each group's top `k` false positives and top `k` false negatives by confidence, deduplicated."""
    errors = (
        filter_by_outcome(scores, "fp", "fn")
        .where(F.col("p0").isNotNull())
        .select(*by, "outcome", id_col, *keep, "p0")
        .distinct()
    )
    most_confident_first = F.when(F.col("outcome") == "fp", F.col("p0")).otherwise(
        -F.col("p0")
    )
    ranked = get_top_k_per_group(
        errors, [*by, "outcome"], [most_confident_first, id_col], k, "rank_no"
    )
    return ranked.select(*by, "outcome", "rank_no", id_col, *keep, "p0")


def score_rejection_reason() -> Column:
    """Return the first reason a logged score fails validation, or null if it is valid."""
    probabilities = F.col("probability")
    prediction = F.col("prediction")
    p0 = class_probability(probabilities, 0)
    p1 = class_probability(probabilities, 1)
    sums_to_one = (F.size(probabilities) == 2) & (F.abs(p0 + p1 - 1) <= SUM_TOLERANCE)
    prediction_matches_p0 = ((prediction == 0) & (p0 >= 0.5)) | (
        (prediction == 1) & (p0 <= 0.5)
    )
    return (
        F.when(~is_binary(F.col("label")), "bad_label")
        .when(~F.coalesce(sums_to_one, F.lit(False)), "bad_probability")
        .when(~F.coalesce(prediction_matches_p0, F.lit(False)), "bad_prediction")
    )

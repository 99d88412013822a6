"""Reports broken down by geography, time and category, or evaluated against verified labels.

Each report aggregates the scores before joining, so a district or record with a very large number
of scores does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrove.functions import metrics
from tabgrove.functions.metrics import COUNT_AGG_COLUMNS, LOSS_AGG_COLUMNS
from tabgrove.functions.probability import CONFUSION_CELLS, in_confusion_cell, is_binary
from tabgrove.operators.cleaning import fill_categoricals
from tabgrove.operators.evaluation import aggregate_counts_and_loss
from tabgrove.operators.profiling import unpivot_features


def by_geography(
    scores: DataFrame, districts: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Report metrics per district, per region and overall. `area_level` identifies the rollup level."""
    area_cols = ["region_name", "district_id"]
    grouping_sets = [[*by, *area_cols[:depth]] for depth in (2, 1, 0)]
    area_level = (
        F.when(F.grouping("district_id") == 0, "district")
        .when(F.grouping("region_name") == 0, "region")
        .otherwise("all")
    )
    return (
        aggregate_counts_and_loss(scores, [*by, "district_id"])
        .join(districts.select(*area_cols), "district_id", "left")
        .groupingSets(grouping_sets, *by, *area_cols)
        .agg(
            area_level.alias("area_level"),
            *metrics.rollup_aggregates(*COUNT_AGG_COLUMNS),
        )
        .select(
            *by,
            "area_level",
            *area_cols,
            "n",
            *CONFUSION_CELLS,
            metrics.accuracy(),
            metrics.majority_baseline(),
            metrics.mcc(),
        )
    )


def by_category(
    scores: DataFrame,
    records: DataFrame,
    key: str,
    categorical: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Report error rates for each value of each categorical feature. `records` must be unique on `key`."""
    record_counts = aggregate_counts_and_loss(
        scores.where(F.col(key).isNotNull()), [*by, key]
    )
    joined_df = record_counts.join(
        fill_categoricals(records.select(key, *categorical), categorical), key
    )
    tp, fp, fn, tn = map(F.col, CONFUSION_CELLS)
    return (
        unpivot_features(joined_df, categorical, keep=[*by, *COUNT_AGG_COLUMNS])
        .groupBy(*by, "feature", "category")
        .agg(*metrics.rollup_aggregates(*COUNT_AGG_COLUMNS))
        .select(
            *by,
            "feature",
            "category",
            "n",
            *CONFUSION_CELLS,
            metrics.accuracy(),
            F.try_divide(tp, tp + fn).alias("true_positive_rate"),
            F.try_divide(fp, fp + tn).alias("false_positive_rate"),
        )
    )


def report_by_trailing_week(
    scores: DataFrame, time_col: str, day_col: str, by: Sequence[str]
) -> DataFrame:
    """Report daily accuracy, and rolling metrics over the seven calendar days ending on each day."""
    week_window = (
        Window.partitionBy(*by).orderBy(F.unix_date(day_col)).rangeBetween(-6, 0)
    )
    return (
        aggregate_counts_and_loss(
            scores, [*by, F.col(time_col).cast("date").alias(day_col)]
        )
        .withColumns({"day_n": F.col("n"), "day_accuracy": metrics.accuracy()})
        .withColumns(
            {
                name: F.sum(name).over(week_window)
                for name in (*COUNT_AGG_COLUMNS, *LOSS_AGG_COLUMNS)
            }
        )
        .select(
            *by,
            day_col,
            "day_n",
            "day_accuracy",
            F.col("n").alias("week_n"),
            metrics.accuracy().alias("week_accuracy"),
            metrics.mcc().alias("week_mcc"),
            metrics.log_loss().alias("week_log_loss"),
        )
    )


def report_with_verified_labels(
    scores: DataFrame, verified: DataFrame, key: str, score_id: str, by: Sequence[str]
) -> DataFrame:
    """Report metrics using the `label` in `verified` (unique on `key`) instead of the logged label.

    In the output, `scores` counts all distinct scores, `n` counts those with a verified label, and
    `relabelled` counts the verified ones whose logged label was missing or different.
    """
    logged_label = F.col("logged")
    prediction = F.col("prediction")
    label = F.col("label")
    binary_or_null = [F.when(is_binary(c), c) for c in (label, prediction)]
    record_counts = (
        scores.select(
            *by,
            key,
            score_id,
            binary_or_null[0].alias("logged"),
            binary_or_null[1].alias("prediction"),
        )
        .distinct()
        .groupBy(*by, key, "logged", "prediction")
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        record_counts.join(verified.select(key, "label"), key, "left")
        .groupBy(*by)
        .agg(
            F.sum("count").alias("scores"),
            count_where(label.isNotNull()).alias("n"),
            count_where(label.isNotNull() & ~label.eqNullSafe(logged_label)).alias(
                "relabelled"
            ),
            *(
                count_where(in_confusion_cell(cell, label, prediction)).alias(cell)
                for cell in CONFUSION_CELLS
            ),
        )
        .withColumn("correct", F.col("tp") + F.col("tn"))
        .select(
            *by,
            "scores",
            "n",
            "relabelled",
            *CONFUSION_CELLS,
            metrics.accuracy(),
            metrics.mcc(),
        )
    )


def find_streaks_below_baseline(
    daily_counts: DataFrame, day_col: str, by: Sequence[str], min_days: int
) -> DataFrame:
    """Find maximal runs of at least `min_days` consecutive days with accuracy below the majority-class baseline.

    `daily_counts` has one row per group and day, aggregated over scores whose label is 0 or 1.
    """
    baseline = F.greatest("positives", F.col("n") - F.col("positives"))
    below_baseline_df = daily_counts.withColumn("baseline_correct", baseline).where(
        F.col("correct") < F.col("baseline_correct")
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    streak_id = F.unix_date(day_col) - F.row_number().over(
        Window.partitionBy(*by).orderBy(day_col)
    )
    return (
        below_baseline_df.withColumn("run", streak_id)
        .groupBy(*by, "run")
        .agg(
            F.min(day_col).alias("first_day"),
            F.max(day_col).alias("last_day"),
            *metrics.rollup_aggregates("n", "correct", "baseline_correct"),
        )
        .where(F.datediff("last_day", "first_day") + 1 >= min_days)
        .drop("run")
    )

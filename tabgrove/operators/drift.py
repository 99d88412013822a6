"""Feature drift between new data and the training table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.operators.grouping import with_running_totals
from tabgrove.operators.profiling import unpivot_features
from tabgrove.roles import UNKNOWN, ColumnRoles

_VALUE_COLUMNS = ["feature", "category", "value"]


def compute_feature_drift(
    training_df: DataFrame, new_df: DataFrame, roles: ColumnRoles, period_col: str
) -> DataFrame:
    """Compute the row count `n`, `null_count` and a `distance` in [0, 1] per period and feature of `new_df`.

    Categorical features use the total variation distance, with null treated as `unknown`. Continuous
    features use the Kolmogorov-Smirnov distance, ignoring nulls. The distance is null if either side
    has no values.

    Both distances only need to be evaluated at the values that occur in the period, so the training
    counts are joined by value rather than replicated for each period.
    """
    counts = _count_values_by_period(
        training_df.withColumn(period_col, F.lit(None)), roles, period_col
    ).withColumn("is_training", F.lit(True))
    counts = counts.unionByName(
        _count_values_by_period(new_df, roles, period_col).withColumn(
            "is_training", F.lit(False)
        )
    )
    totals = with_running_totals(
        counts,
        ["is_training", period_col, "feature"],
        ["category", "value"],
        ["present"],
    )
    # Keep values that only occur in the new data, with a count of 0, so the training CDF is defined at them.
    training_counts = totals.groupBy(*_VALUE_COLUMNS).agg(
        F.sum(F.when(F.col("is_training"), F.col("present")).otherwise(0)).alias(
            "trained"
        )
    )
    baseline = with_running_totals(
        training_counts, ["feature"], ["category", "value"], ["trained"]
    )

    def proportion_diff(new_count: Column, training_count: Column) -> Column:
        return F.try_divide(new_count, "present_total") - F.try_divide(
            training_count, "trained_total"
        )

    present = F.col("present")
    present_before = F.col("present_before")
    pmf_diff = proportion_diff(present, F.col("trained"))
    left_cdf_diff = proportion_diff(present_before, F.col("trained_before"))
    cdf_diff = proportion_diff(
        present_before + present, F.col("trained_before") + F.col("trained")
    )
    tv_distance = F.sum((pmf_diff + F.abs(pmf_diff)) / 2)
    ks_distance = F.max(F.greatest(F.abs(left_cdf_diff), F.abs(cdf_diff)))
    return (
        _with_join_key(totals.where(~F.col("is_training")))
        .join(_with_join_key(baseline).drop("feature"), "_value")
        .groupBy(period_col, "feature")
        .agg(
            F.sum("n").alias("n"),
            F.sum("nulls").alias("null_count"),
            F.when(~F.col("feature").isin(*roles.categorical), ks_distance)
            .when(tv_distance > 1, 1.0)
            .otherwise(tv_distance)
            .alias("distance"),
        )
    )


def _count_values_by_period(
    df: DataFrame, roles: ColumnRoles, period_col: str
) -> DataFrame:
    """Count all rows (`n`), `nulls` and rows used in the distance (`present`) per period and value."""
    is_categorical = F.col("feature").isin(*roles.categorical)
    is_null = F.col("category").isNull() & F.col("value").isNull()
    category = F.when(is_categorical, F.coalesce("category", F.lit(UNKNOWN)))
    return (
        unpivot_features(df, roles.categorical, roles.continuous, keep=[period_col])
        .groupBy(period_col, *_VALUE_COLUMNS)
        .count()
        .withColumn("nulls", F.when(is_null, F.col("count")).otherwise(0))
        .withColumn(
            "present", F.when(is_categorical | ~is_null, F.col("count")).otherwise(0)
        )
        .groupBy(period_col, "feature", category.alias("category"), "value")
        .agg(
            F.sum("count").alias("n"),
            F.sum("nulls").alias("nulls"),
            F.sum("present").alias("present"),
        )
    )


def _with_join_key(df: DataFrame) -> DataFrame:
    """Pack the value columns into a struct to use as a null-safe join key."""
    return df.withColumn("_value", F.struct(*_VALUE_COLUMNS)).drop("category", "value")

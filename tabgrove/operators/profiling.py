"""Data profiling: previews, schemas, value counts, quantiles and column statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.values import binary_label, column
from tabgrove.operators.grouping import with_running_totals
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import create_local_df


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return the first `num_rows` rows by `order_by`. Each task emits only its local top rows."""
    return df.orderBy(*map(column, order_by)).limit(num_rows)


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column, with its position, name, data type and nullability."""
    fields = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "column_no int, column_name string, data_type string, nullable boolean"
    return create_local_df(df.sparkSession, fields, schema)


def unpivot_features(
    df: DataFrame,
    categorical: Sequence[str] = (),
    continuous: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot features to long format: the `keep` columns, `feature`, and its `category` or `value`.

    This allows all features to be processed with a single scan and aggregation.
    """
    null_category = F.lit(None).cast("string")
    null_value = F.lit(None).cast(
        df.schema[continuous[0]].dataType if continuous else "double"
    )
    entries = [(name, column(name).cast("string"), null_value) for name in categorical]
    entries += [(name, null_category, column(name)) for name in continuous]
    structs = [
        F.struct(
            F.lit(name).alias("feature"),
            category.alias("category"),
            value.alias("value"),
        )
        for name, category, value in entries
    ]
    return df.select(*keep, F.inline(F.array(*structs)))


def value_counts(
    labelled_df: DataFrame,
    categorical: Sequence[str] = (),
    continuous: Sequence[str] = (),
) -> DataFrame:
    """Count rows (`n`) and `positives` per `feature` and distinct `category` or `value`."""
    return (
        unpivot_features(labelled_df, categorical, continuous, keep=[LABEL])
        .groupBy("feature", "category", "value")
        .agg(F.count("*").alias("n"), F.count_if(F.col(LABEL) == 1).alias("positives"))
    )


def compute_cumulative_counts(counts: DataFrame) -> DataFrame:
    """Return the non-null values from `value_counts`, with running totals of `n` and `positives` per feature."""
    non_null_counts = counts.where(F.col("value").isNotNull()).drop("category")
    return with_running_totals(
        non_null_counts, ["feature"], ["value"], ["n", "positives"]
    )


def compute_quantile_cuts(cumulative_counts: DataFrame, num_bins: int) -> DataFrame:
    """Compute each feature's exact quantiles from the output of `compute_cumulative_counts`.

    Cut i, for i from 1 to num_bins - 1, is the lowest value with at least i / num_bins of the rows at
    or below it, so a very frequent value can appear as several cut points.
    """
    first_cut = F.expr(f"n_before * {num_bins} div n_total") + 1
    last_cut = F.least(
        F.expr(f"(n_before + n) * {num_bins} div n_total"), F.lit(num_bins - 1)
    )
    return cumulative_counts.where(first_cut <= last_cut).select(
        "feature",
        F.explode(F.sequence(first_cut.cast("int"), last_cut.cast("int"))).alias(
            "cut_no"
        ),
        F.col("n_total").alias("m"),
        F.col("value").alias("cut_value"),
        (F.col("n_before") + F.col("n")).alias("rows_up_to"),
        (F.col("positives_before") + F.col("positives")).alias("positives_up_to"),
    )


def profile_columns(
    df: DataFrame, categorical: Sequence[str], continuous: Sequence[str]
) -> DataFrame:
    """Return one row per column, with its null count, exact distinct count, mode, min, max and mean."""
    counts = (
        unpivot_features(df, categorical, continuous)
        .groupBy("feature", "category", "value")
        .count()
    )
    # Zero-count placeholders ensure every column appears in the profile even if the table is empty.
    zero_counts = [(name, 0) for name in (*categorical, *continuous)]
    placeholders = create_local_df(
        df.sparkSession, zero_counts, "feature string, count bigint"
    )

    row_count, value = F.col("count"), F.col("value")
    value_str = F.coalesce("category", value.cast("string"))
    non_null_count = F.when(value_str.isNotNull(), row_count).otherwise(0)
    most_frequent_first = F.struct(-non_null_count, value, F.col("category"))
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(F.col("feature").alias("column_name"))
        .agg(
            F.sum(row_count).alias("n"),
            F.sum(row_count - non_null_count).alias("null_count"),
            F.count(value_str).alias("distinct_count"),
            F.min_by(value_str, most_frequent_first).alias("top_value"),
            F.max(non_null_count).alias("top_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.try_divide(
                F.sum(value.cast("double") * row_count), F.sum(non_null_count)
            ).alias("mean_value"),
        )
    )


def audit_target(df: DataFrame, roles: ColumnRoles, positive: str) -> DataFrame:
    """Return one row per raw target value, with its label, share of rows and whether it looks misspelt.

    A misspelling differs from a valid value only by spaces, full stops or a lowercase `k`.
    """
    target = column(roles.target)
    normalized_target = F.translate(target, "k .", "K")
    verdict = (
        F.when(target.isNull(), "missing")
        .when(target.isin(roles.negative, positive), "clean")
        .when(normalized_target == roles.negative, "misspelt_low")
        .when(normalized_target == positive, "misspelt_high")
        .otherwise("other")
    )
    counts = df.groupBy(target).agg(F.count("*").alias("n"))
    total_count = counts.agg(F.sum("n")).scalar()
    return counts.select(
        target,
        binary_label(target, roles.negative).alias(LABEL),
        verdict.alias("verdict"),
        "n",
        (F.col("n") / total_count).alias("share"),
    )

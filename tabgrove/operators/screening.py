"""Exact best-split search per feature, computed from value counts.

Both functions take the output of `profiling.value_counts` on a table without nulls.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.operators.grouping import get_best_within_tolerance, with_running_totals

GINI_TOLERANCE = 1e-12
GAIN_TOLERANCE = 1e-9


def find_best_gini_splits(counts_df: DataFrame) -> DataFrame:
    """Return the split with the largest decrease in Gini impurity for each feature.

    The left child holds a single `category`, or the values up to and including `threshold`. Ties are
    broken by the first category or the lowest threshold. Constant features have no split and are omitted.
    """
    totals_df = with_running_totals(
        counts_df, ["feature"], ["category", "value"], ["n", "positives"]
    )

    def left_count(col_name: str) -> Column:
        preceding_count = F.when(
            F.col("category").isNull(), F.col(f"{col_name}_before")
        ).otherwise(0)
        return F.col(col_name) + preceding_count

    def weighted_impurity(rows: Column, positives: Column) -> Column:
        positive_rate = positives / rows
        return 2 * positive_rate * (1 - positive_rate) * rows / F.col("n_total")

    rows = F.col("n_total")
    positives = F.col("positives_total")
    left_rows = left_count("n")
    left_positives = left_count("positives")
    gain = (
        weighted_impurity(rows, positives)
        - weighted_impurity(left_rows, left_positives)
        - weighted_impurity(rows - left_rows, positives - left_positives)
    )
    candidates_df = totals_df.where(left_rows < rows).select(
        "feature",
        "category",
        F.col("value").alias("threshold"),
        left_rows.alias("left_rows"),
        left_positives.alias("left_positives"),
        gain.alias("gain"),
    )
    return get_best_within_tolerance(
        candidates_df, ["feature"], "gain", GINI_TOLERANCE, ["category", "threshold"]
    )


def find_best_first_round_splits(
    counts_df: DataFrame,
    missing: float,
    rate: float,
    split_penalty: float,
    leaf_penalty: float,
    min_child_weight: float,
) -> DataFrame:
    """Return each continuous feature's best first-round boosting split and default direction for `missing`.

    In the first round, every row has gradient 0.5 - label and hessian 0.25. The gain may be
    negative. Ties are broken by the lowest threshold, then by sending missing values left.
    """
    is_missing = F.col("value") == missing
    grad_stats = {"g": F.col("n") / 2 - F.col("positives"), "h": F.col("n") / 4}
    stat_cols = {
        name: F.when(is_missing, 0).otherwise(stat) for name, stat in grad_stats.items()
    }
    stat_cols |= {
        f"missing_{name}": F.when(is_missing, stat).otherwise(0)
        for name, stat in grad_stats.items()
    }
    totals_df = with_running_totals(
        counts_df.withColumns(stat_cols), ["feature"], ["value"], list(stat_cols)
    )

    def parent_sum(name: str) -> Column:
        return F.col(f"{name}_total") + F.col(f"missing_{name}_total")

    def left_sum(name: str) -> Column:
        missing_sum = F.when(
            F.col("missing_left"), F.col(f"missing_{name}_total")
        ).otherwise(0)
        return F.col(f"{name}_before") + F.col(name) + missing_sum

    def right_sum(name: str) -> Column:
        return parent_sum(name) - left_sum(name)

    def score(node_sum) -> Column:
        return node_sum("g") * node_sum("g") / (node_sum("h") + leaf_penalty)

    def node_value(node_sum) -> Column:
        return 0.0 - rate * node_sum("g") / (node_sum("h") + leaf_penalty)

    candidates_df = (
        totals_df.where(~is_missing)
        .withColumn("missing_left", F.explode(F.lit([True, False])))
        .where(
            (left_sum("h") >= min_child_weight) & (right_sum("h") >= min_child_weight)
        )
        .select(
            "feature",
            F.col("value").alias("threshold"),
            "missing_left",
            (F.col("missing_h_total") * 4).cast("bigint").alias("missing_rows"),
            (
                (score(left_sum) + score(right_sum) - score(parent_sum)) / 2
                - split_penalty
            ).alias("gain"),
            node_value(left_sum).alias("left_value"),
            node_value(right_sum).alias("right_value"),
        )
    )
    tie_breakers = ["threshold", ~F.col("missing_left")]
    return get_best_within_tolerance(
        candidates_df, ["feature"], "gain", GAIN_TOLERANCE, tie_breakers
    )

"""Per-group operations and joins that stay parallel under data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tabgrove.runtime import broadcast_if_small, checkpoint_to_shared_dir

# Maximum rows per chunk (`_piece`), which bounds the window partition size in `with_running_totals`.
PIECE_ROWS = 50_000

_SALTS = 1024

_PIECE = ["_group", "_piece"]
_HELPERS = [*_PIECE, "_place"]


def null_safe_group_key(by: Sequence[str]) -> Column:
    """Pack the grouping columns into a struct to use as a null-safe join key."""
    return F.struct(F.lit(0).alias("_any"), *by)


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order_by`.

    This uses an aggregation, so each task shuffles one row per key however many duplicates it has.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the keys of `rows` with a hash of `salt_cols`.

    Each row of `lookup_df` is replicated only for the salts that occur with its key. `rows` is read twice.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(_SALTS)))
    replicated = salted.select(*key, "_salt").distinct().join(lookup_df, list(key))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def skew_safe_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left join without hot-key skew: broadcast `lookup_df` if it is small, otherwise use a salted join."""
    maybe_broadcast = broadcast_if_small(lookup_df)
    if maybe_broadcast is lookup_df:
        return salted_join(rows, lookup_df, key, salt_cols, "left")
    return rows.join(maybe_broadcast, list(key), "left")


def get_top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `rank_col`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default), Spark limits
    each task's output to `k` rows per group before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add the exclusive running sum `<name>_before` and group total `<name>_total` for each of `sum_cols`.

    A plain window would sort each group in a single task. Instead, the rows are sorted globally and
    split into small chunks. Each chunk is summed independently and offset by the totals of the
    preceding chunks. `order_by` must be unique within each group.
    """
    sorted_df, is_small = _range_partition_and_sort(df, by, order_by)
    if is_small:
        return sorted_df.withColumns(_build_running_totals(sum_cols, order_by)).drop(
            *_HELPERS
        )
    chunk_offsets = (
        sorted_df.groupBy(*_PIECE)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .withColumns(_build_running_totals(sum_cols, ["_piece"]))
        .drop(*sum_cols)
    )
    window = Window.partitionBy(*_PIECE).orderBy(*order_by)
    sums = {
        f"{name}_before": F.col(f"{name}_before") + _exclusive_running_sum(name, window)
        for name in sum_cols
    }
    return sorted_df.join(chunk_offsets, _PIECE).withColumns(sums).drop(*_HELPERS)


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    size: str,
) -> DataFrame:
    """Add each row's 0-based position in its group as `rank_col`, and the group's row count as `size`.

    This works like `with_running_totals`, but the sort already gives each row's position within its
    chunk, which avoids a second shuffle.
    """
    sorted_df, is_small = _range_partition_and_sort(df, by, order_by)
    if is_small:
        group_window = Window.partitionBy("_group")
        ranks = {
            rank_col: F.col("_place") - F.min("_place").over(group_window),
            size: F.count("*").over(group_window),
        }
        return sorted_df.withColumns(ranks).drop(*_HELPERS)
    chunk_offsets = (
        sorted_df.groupBy(*_PIECE)
        .agg(F.count("*").alias("n"), F.min("_place").alias("first_place"))
        .withColumns(_build_running_totals(["n"], ["_piece"]))
        .select(
            *_PIECE,
            (F.col("n_before") - F.col("first_place")).alias(rank_col),
            F.col("n_total").alias(size),
        )
    )
    joined = sorted_df.join(broadcast_if_small(chunk_offsets), _PIECE)
    return joined.withColumn(rank_col, F.col(rank_col) + F.col("_place")).drop(
        *_HELPERS
    )


def get_best_within_tolerance(
    df: DataFrame,
    by: Sequence[str],
    score: str,
    tolerance: float,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return each group's first row by `order_by` whose `score` is within `tolerance` of the maximum.

    The tolerance prevents floating-point error from breaking ties between equally good candidates.
    Rows with a null score are ignored.
    """
    candidates = df.where(F.col(score).isNotNull()).select(
        "*", null_safe_group_key(by).alias("_group")
    )
    max_scores = broadcast_if_small(
        candidates.groupBy("_group").agg(F.max(score).alias("_peak"))
    )
    return (
        candidates.join(max_scores, "_group")
        .where(F.col(score) >= F.col("_peak") - tolerance)
        .groupBy("_group")
        .agg(F.min_by(F.struct(*df.columns), F.struct(*order_by)).alias("_first"))
        .select("_first.*")
    )


def _range_partition_and_sort(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, bool]:
    """Return the sorted rows with the `_HELPERS` columns, and whether they fit in a single partition.

    `_place` increases with the sort order and is consecutive within a chunk. Spark samples the data to
    choose range partition bounds, so the result is checkpointed to give both downstream plans the same IDs.
    """
    rows = checkpoint_to_shared_dir(
        df.orderBy(*by, *order_by).withColumn("_place", F.monotonically_increasing_id())
    )
    is_small = rows.rdd.getNumPartitions() <= 1
    rows = rows.select(
        "*",
        null_safe_group_key(by).alias("_group"),
        F.expr(f"_place div {PIECE_ROWS}").alias("_piece"),
    )
    return (rows.coalesce(1) if is_small else rows), is_small


def _build_running_totals(
    sum_cols: Sequence[str], order_by: Sequence[Column | str]
) -> dict[str, Column]:
    group_window = Window.partitionBy("_group")
    sums = {
        f"{name}_before": _exclusive_running_sum(name, group_window.orderBy(*order_by))
        for name in sum_cols
    }
    return sums | {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}


def _exclusive_running_sum(sum_col: str, ordered_window: WindowSpec) -> Column:
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(sum_col).over(cumulative_window) - F.col(sum_col)

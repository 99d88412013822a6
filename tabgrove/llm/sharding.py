"""Stratified sharding that preserves the corpus's source mixture in every shard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabgrove.runtime import broadcast_if_small, materialize_to_parquet

_CELLS_PER_PARTITION = 8
_PHASE_BITS = 20


def interleave_shards(
    df: DataFrame,
    n_shards: int,
    source_col: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous zero-based `slot` in it, replacing any such columns.

    Each source's rows are shuffled by a seeded hash of `key`. Row r of a source with n rows gets the
    fractional rank (r + phase) / n, where phase is a per-source offset between 0 and 1. Rows are
    ordered by that rank and split into shards whose sizes differ by at most one, so any contiguous
    range contains each source in proportion. A null source is its own stratum. Ties on the key are
    broken by a hash of all columns, so the result does not depend on the partitioning. Text content
    and length have no other effect, and empty input returns no rows.

    Both rankings are bucketed (into cells and bands). The buckets are counted first and then sorted
    independently, so no task sorts an entire source.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_cells = _CELLS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    df = df.drop("shard", "slot")
    columns = [df[f"`{name.replace('`', '``')}`"] for name in df.columns]
    key_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 24)
    hashed_df = df.select(
        F.struct(*columns).alias("row"),
        F.xxhash64(F.lit(seed), source_col).alias("stratum"),
        key_hash.alias("draw"),
        F.shiftright(key_hash * n_cells, 40).alias("cell"),
    )
    stratum_window = Window.partitionBy("stratum")
    cells_df = hashed_df.groupBy("stratum", "cell").count()
    cells_df = materialize_to_parquet(
        _with_preceding_count(cells_df, stratum_window, "cell").withColumn(
            "n", F.sum("count").over(stratum_window)
        ),
        "cells",
    )

    bands_df = _count_rows_per_band(cells_df, n_cells)
    global_window = Window.partitionBy()
    bands_df = (
        _with_preceding_count(bands_df, global_window, "band")
        .withColumn("total", F.sum("count").over(global_window))
        .drop("count")
    )

    cell_window = Window.partitionBy("stratum", "cell").orderBy(
        "draw", F.xxhash64(F.to_json("row"))
    )
    ranked_df = hashed_df.join(broadcast_if_small(cells_df), ["stratum", "cell"])
    ranked_df = ranked_df.withColumn(
        "rank", F.col("before") + F.row_number().over(cell_window) - 1
    )
    fractional_rank = (F.col("rank") + _source_phase() / 2**_PHASE_BITS) / F.col("n")
    ranked_df = ranked_df.select(
        "row",
        "stratum",
        fractional_rank.alias("fraction"),
        _band_index(F.col("rank"), n_cells).alias("band"),
    )
    band_window = Window.partitionBy("band").orderBy("fraction", "stratum")
    indexed_df = ranked_df.join(broadcast_if_small(bands_df), "band")
    indexed_df = indexed_df.withColumn(
        "place", F.col("before") + F.row_number().over(band_window) - 1
    )
    indexed_df = indexed_df.withColumn(
        "shard", _integer_divide(F.col("place") * n_shards, F.col("total"))
    )
    shard_start = _integer_divide(
        F.col("shard") * F.col("total") + n_shards - 1, F.lit(n_shards)
    )
    return indexed_df.select(
        "row.*",
        F.col("shard").cast("int").alias("shard"),
        (F.col("place") - shard_start).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by `shard` to a new directory. Reading files in name order yields rows by `slot`."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _with_preceding_count(
    counts_df: DataFrame, window: Window, order_col: str
) -> DataFrame:
    """Add `before`, the exclusive running total of `count`. Each window partition has one row per bucket."""
    return counts_df.withColumn(
        "before", F.sum("count").over(window.orderBy(order_col)) - F.col("count")
    )


def _count_rows_per_band(cells_df: DataFrame, n_bands: int) -> DataFrame:
    """Count the rows in each band of fractional ranks. A cell's rank range usually overlaps one or two bands."""
    start = F.col("before")
    stop = F.col("before") + F.col("count")
    band = F.col("band")

    def first_rank(band_index: Column) -> Column:
        return _integer_divide(
            band_index * F.col("n") - _band_offset(n_bands) + n_bands - 1,
            F.lit(n_bands),
        )

    cell_bands_df = cells_df.withColumn(
        "band",
        F.explode(
            F.sequence(_band_index(start, n_bands), _band_index(stop - 1, n_bands))
        ),
    )
    overlap = F.least(stop, first_rank(band + 1)) - F.greatest(start, first_rank(band))
    return cell_bands_df.groupBy("band").agg(F.sum(overlap).alias("count"))


def _band_index(rank: Column, n_bands: int) -> Column:
    """Compute floor(fractional rank * `n_bands`) using integer arithmetic."""
    return _integer_divide(rank * n_bands + _band_offset(n_bands), F.col("n"))


def _band_offset(n_bands: int) -> Column:
    return F.shiftright(_source_phase() * n_bands, _PHASE_BITS)


def _source_phase() -> Column:
    """Derive a per-source phase. With a shared phase, rows from many small sources would cluster at the same ranks."""
    return F.shiftrightunsigned("stratum", 64 - _PHASE_BITS)


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

"""Labelled vectors cached on the executors as blocks of binned, deduplicated rows (patterns)."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.values import column
from tabgrove.models.blocks import Block, packed
from tabgrove.models.slots import entry_columns
from tabgrove.models.sparse.binning import SlotBins
from tabgrove.models.sparse.columns import SparseColumns
from tabgrove.operators.encoding import FeatureEncoding, vector_width
from tabgrove.roles import LABEL
from tabgrove.runtime import cached, scratch_tables

# Block sizing assumes this many entries per row. Longer rows count as multiple rows.
TYPICAL_ENTRIES_PER_ROW = 12


@dataclass(frozen=True)
class SparseTable:
    """Training data as blocks of `SparseColumns`, with per-pattern `labels`, `counts` and sampling `keys`.

    `size` is the equivalent number of typical-length patterns, and `row_weight` is the ratio of
    `size` to the actual pattern count.
    """

    bins: SlotBins
    blocks: RDD
    size: int
    row_weight: float
    row_count: int


def extract_vector_examples(
    dataset: DataFrame, label_col: str, features_col: str, **extra_cols: Column
) -> DataFrame:
    """Extract `label`, `width`, `indices` and `values` from a DataFrame of dense or sparse vectors.

    `extra_cols` become part of the deduplication key and are passed through to the blocks by name.
    """
    vector = column(features_col)
    aliased_cols = [expr.alias(name) for name, expr in extra_cols.items()]
    return _select_examples(
        dataset, label_col, vector_width(vector), *entry_columns(vector), *aliased_cols
    )


def build_encoded_examples(
    dataset: DataFrame, label_col: str, encoding: FeatureEncoding
) -> DataFrame:
    """Build the equivalent of `extract_vector_examples` on the encoded dataset, without assembling vectors."""
    indices, values = (F.array(*columns) for columns in zip(*encoding.entries()))
    vector_cols = (
        F.lit(encoding.width),
        indices.alias("indices"),
        values.alias("values"),
    )
    return _select_examples(encoding.index_and_impute(dataset), label_col, *vector_cols)


@contextmanager
def sparse_table(
    examples: DataFrame,
    missing: float | None,
    max_bins: int | None,
    trees_per_pass: int = 1,
) -> Iterator[SparseTable]:
    """Bin, deduplicate and cache examples. Duplicate rows are stored once, with a count."""
    with scratch_tables(examples.sparkSession, "slot-bins") as materialize:
        bins = SlotBins.learn(examples, missing, max_bins, materialize)
        binned_df = bins.apply(examples, materialize)
        patterns = binned_df.groupBy(*binned_df.columns).count()
        with cached(patterns.withColumn("key", F.xxhash64(LABEL, "codes"))) as patterns:
            totals = patterns.agg(
                F.count("*"), F.sum(F.size("codes")), F.sum("count")
            ).first()
            pattern_count, entry_count, row_count = (total or 0 for total in totals)
            size = max(pattern_count, entry_count // TYPICAL_ENTRIES_PER_ROW)
            with packed(patterns, size, ["key"], _pack_block, trees_per_pass) as blocks:
                patterns.unpersist()
                yield SparseTable(
                    bins, blocks, size, size / (pattern_count or 1), row_count
                )


def _select_examples(
    dataset: DataFrame, label_col: str, width: Column, *other_cols: Column
) -> DataFrame:
    label = column(label_col).cast("double")
    return dataset.where(label.isin(0, 1)).select(
        label.cast("int").alias(LABEL), width.alias("width"), *other_cols
    )


def _pack_block(patterns: pa.Table) -> Block:
    codes = pc.list_flatten(patterns["codes"]).to_numpy()
    row_indices = np.arange(len(patterns), dtype=np.int32).repeat(
        pc.list_value_length(patterns["codes"]).to_numpy()
    )
    sort_order = np.argsort(codes, kind="stable")
    extra_cols = patterns.drop_columns([LABEL, "codes", "count", "key"])
    return SparseColumns.of_entries(
        row_indices.take(sort_order), codes.take(sort_order)
    )._asdict() | {
        "labels": patterns[LABEL].to_numpy().astype(np.bool_),
        "counts": patterns["count"].to_numpy(),
        "keys": patterns["key"].to_numpy(),
        **{name: extra_cols[name].to_numpy() for name in extra_cols.column_names},
    }

"""Encode each non-zero vector entry as a bin code that packs its slot index and bin index."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.models.slots import extract_nonzero_entries
from tabgrove.operators.grouping import salted_join, with_running_totals
from tabgrove.runtime import create_local_df

# Maximum number of bin edges (24 bytes each) sent to every task. Above this, entries are encoded with a join.
MAX_SHIPPED_EDGES = 1_000_000

_MISSING_HALF = -1
_VECTOR_PARTS = ("width", "indices", "values")


class BinCodeLayout(NamedTuple):
    """Bit layout of a bin code: the slot index, followed by `bits` bits for the bin index.

    Every slot has the same bins in ascending order: `bins_per_sign` for negative values, one for zero,
    `bins_per_sign` for positive values, and finally the missing bin. Tasks therefore need no per-slot
    lookup table. `used_codes` is an upper bound on the number of distinct codes in the data.
    """

    width: int
    bins_per_sign: int
    zero_is_missing: bool
    used_codes: int

    @property
    def zero_bin(self) -> int:
        return self.bins_per_sign

    @property
    def missing_bin(self) -> int:
        return 2 * self.bins_per_sign + 1

    @property
    def empty_bin(self) -> int:
        """The default bin for rows with no stored entry in a slot."""
        return self.missing_bin if self.zero_is_missing else self.zero_bin

    @property
    def bits(self) -> int:
        return self.missing_bin.bit_length()

    @property
    def size(self) -> int:
        """The exclusive upper bound on codes."""
        return self.width << self.bits

    def code[T: (Column, np.ndarray)](self, slot: T, is_positive: T, bin_no: T) -> T:
        """Encode a slot, a sign and a bin index within that sign. `is_positive` is 0 or 1."""
        return slot * 2**self.bits + is_positive * (self.zero_bin + 1) + bin_no

    def bins(self, codes: np.ndarray) -> np.ndarray:
        """Extract the bin index from each code."""
        return codes & 2**self.bits - 1


@dataclass(frozen=True)
class SlotBins:
    """Fitted bins for each *half*, meaning the negative or the positive values of one slot.

    `values` maps each half's distinct values to their `bin_no`, and `tops` holds each bin's upper bound.
    Both stay distributed. A half with a single value, as in a one-hot slot, needs no bin edges.
    """

    space: BinCodeLayout
    missing: float | None
    values: DataFrame
    tops: DataFrame
    edge_count: int

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        missing: float | None,
        max_bins: int | None,
        keep: Callable[[DataFrame], DataFrame],
    ) -> "SlotBins":
        """Bin each half at exact quantiles, or by value if it has at most `max_bins` distinct values.

        `keep` persists a DataFrame for as long as the bins are in use.
        """
        counts = _explode_nonzero_entries(df, missing, "width").groupBy("half", "value")
        counts = counts.agg(
            F.count("*").alias("n"),
            F.lit(1).alias("distinct"),
            F.max("width").alias("width"),
        )
        bin_no = F.col("distinct_before")
        if max_bins is not None:
            quantile = F.expr(f"n_before * {max_bins} div n_total")
            bin_no = F.when(F.col("distinct_total") > max_bins, quantile).otherwise(
                bin_no
            )
        values_df = with_running_totals(
            counts, ["half"], ["value"], ["n", "distinct"]
        ).withColumn("bin_no", bin_no)
        upper_bound = F.max("value").alias("top")
        is_edge = (F.max("distinct_total") > 1).alias("is_edge")
        size_aggs = F.max("width").alias("width"), F.sum("n").alias("n")
        bounds_df = keep(
            values_df.groupBy("half", "bin_no").agg(upper_bound, is_edge, *size_aggs)
        )
        missing_agg = F.sum(F.when(F.col("half") == _MISSING_HALF, F.col("n")))
        width, last_bin, n_bins, n_edges, n_missing = bounds_df.agg(
            F.max("width"),
            F.max("bin_no"),
            F.count("*"),
            F.count_if("is_edge"),
            missing_agg,
        ).first()
        layout = BinCodeLayout(
            width or 1,
            (last_bin or 0) + 1,
            missing == 0,
            n_bins + min(width or 1, n_missing or 0),
        )
        return cls(
            layout,
            missing,
            values_df.select("half", "value", "bin_no"),
            bounds_df,
            n_edges,
        )

    def apply(self, df: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace each vector with its sorted `codes`. `df` must be the data the bins were fitted on."""
        if self.edge_count > MAX_SHIPPED_EDGES:
            return self._coded_by_join(
                keep(df.withColumn("row", F.monotonically_increasing_id()))
            )
        return self._coded_in_tasks(df)

    def thresholds(self, codes: Collection[int]) -> dict[int, float]:
        """Map each code to the upper bound of its bin."""
        codes_df = create_local_df(
            self.tops.sparkSession, [(code,) for code in codes], "code long"
        )
        matched_df = self.tops.select(self._code().alias("code"), "top").join(
            codes_df, "code", "left_semi"
        )
        return dict.fromkeys(codes, 0.0) | dict(matched_df.collect())

    def _code(self) -> Column:
        return self.space.code(
            F.shiftright("half", 1), F.col("half").bitwiseAND(1), F.col("bin_no")
        )

    def _coded_in_tasks(self, df: DataFrame) -> DataFrame:
        layout = self.space
        missing = self.missing
        passthrough_ddl = df.drop(*_VECTOR_PARTS).schema.toDDL()
        edge_table = (
            self.tops.where("is_edge")
            .toArrow()
            .sort_by([("half", "ascending"), ("top", "ascending")])
        )
        edges = np.append(
            _composite_sort_keys(
                edge_table["half"].to_numpy(), edge_table["top"].to_numpy()
            ),
            np.inf,
        )
        edge_bins = np.append(edge_table["bin_no"].to_numpy(), 0)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, slots, values = extract_nonzero_entries(batch)
                halves = 2 * slots + (values > 0)
                idx = np.searchsorted(edges, _composite_sort_keys(halves, values))
                codes = layout.code(
                    slots,
                    values > 0,
                    np.where(edges.real[idx] == halves, edge_bins[idx], 0),
                )
                codes = np.where(
                    values == missing, slots << layout.bits | layout.missing_bin, codes
                )
                offsets = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(
                    np.int32
                )
                yield batch.drop_columns(_VECTOR_PARTS).append_column(
                    "codes", pa.ListArray.from_arrays(offsets, codes)
                )

        return df.mapInArrow(encode_batches, f"{passthrough_ddl}, codes array<long>")

    def _coded_by_join(self, indexed_df: DataFrame) -> DataFrame:
        binned_df = salted_join(
            _explode_nonzero_entries(indexed_df, self.missing, "row"),
            self.values,
            ["half", "value"],
            ["row"],
        )
        missing_code = F.col("slot") * 2**self.space.bits + self.space.missing_bin
        code = F.when(F.col("half") == _MISSING_HALF, missing_code).otherwise(
            self._code()
        )
        codes_df = binned_df.groupBy("row").agg(
            F.sort_array(F.collect_list(code)).alias("codes")
        )
        encoded_df = (
            indexed_df.drop(*_VECTOR_PARTS).join(codes_df, "row", "left").drop("row")
        )
        return encoded_df.withColumn("codes", F.coalesce("codes", F.array()))


def _explode_nonzero_entries(
    df: DataFrame, missing: float | None, extra_col: str
) -> DataFrame:
    """Return one row per non-zero entry, with `extra_col` and the entry's `slot`, `half` and `value`."""
    entries = df.select(
        extra_col, "indices", F.posexplode("values").alias("place", "value")
    )
    value = F.col("value")
    slot = F.coalesce(F.get("indices", F.col("place")), "place").cast("long")
    half = F.when(value == missing, _MISSING_HALF).otherwise(
        2 * slot + (value > 0).cast("int")
    )
    return entries.where((value != 0) & ~F.isnan(value)).select(
        extra_col, slot.alias("slot"), half.alias("half"), value
    )


def _composite_sort_keys(halves: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Pack (half, value) pairs into complex numbers, which NumPy orders lexicographically."""
    return (
        np.stack([halves, values], axis=1, dtype=np.float64).view(np.complex128).ravel()
    )

"""Bitset counting of a forest's sampled rows, 64 at a time, for blocks with few distinct codes.

Each set of rows is a bitset, so the rows in a node that have a given code are the AND of two bitsets.
Their weighted count takes one popcount for each bit plane of the sample counts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabgrove.models.sparse.binning import BinCodeLayout
from tabgrove.models.sparse.columns import SparseColumns, concat_ranges

# A bitset costs the same however few rows have its code, so with more codes it is faster to scan the entries.
MAX_CODES = 1024

# Number of words counted per batch, chosen to fit in the CPU cache.
_STEP_WORDS = 32_768

# Index a bit plane's non-zero words individually if they make up at most this fraction of its words.
_PICKED_SHARE = 0.25


class RowSets(NamedTuple):
    """Bitmap index over rows of a block with no missing values: one bitset for each of the sorted `codes`.

    `before[i]` is the prefix XOR of the first i bitsets. A row has at most one code per slot, so
    XORing two prefixes gives the rows in a range of that slot's bins.
    """

    codes: np.ndarray
    lines: np.ndarray
    before: np.ndarray

    @classmethod
    def of_rows(
        cls, columns: SparseColumns, row_count: int, rows: np.ndarray
    ) -> "RowSets":
        """Build the bitsets for `rows`, assigning bit positions in the given order."""
        positions = np.full(row_count, -1)
        positions[rows] = np.arange(len(rows))
        positions = positions.take(columns.rows)
        code_indices = np.arange(len(columns.codes)).repeat(np.diff(columns.starts))[
            positions >= 0
        ]
        positions = positions[positions >= 0]
        bitsets = np.zeros((len(columns.codes) + 1, (len(rows) + 63) // 64), np.uint64)
        word_indices = (code_indices + 1) * bitsets.shape[1] + (positions >> 6)
        np.add.at(
            bitsets.reshape(-1),
            word_indices,
            np.uint64(1) << (positions & 63).astype(np.uint64),
        )
        return cls(columns.codes, bitsets[1:], np.bitwise_xor.accumulate(bitsets))

    def everyone(self) -> np.ndarray:
        """Return the root node's bitset, which contains all rows."""
        return ~self.before[:1]

    def children(
        self, layout: BinCodeLayout, parents: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Split each bitset in `parents` into left and right children, given the highest code that goes left."""
        slots = codes >> layout.bits
        is_empty_left = layout.bins(codes) >= layout.empty_bin
        slot_bounds = np.searchsorted(self.codes, slots + is_empty_left << layout.bits)
        non_default = (
            self.before[np.searchsorted(self.codes, codes, "right")]
            ^ self.before[slot_bounds]
        )
        right = parents & np.where(is_empty_left[:, None], non_default, ~non_default)
        return np.stack([parents ^ right, right], axis=1).reshape(-1, parents.shape[1])

    def counted(
        self,
        node_masks: np.ndarray,
        nodes: np.ndarray,
        code_indices: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """For each (node, code index) pair, sum the `weights` of the node's rows that have that code."""
        bit_planes = list(_iter_bit_planes(weights))
        sums = np.zeros(len(nodes), np.int64)
        batch_size = max(_STEP_WORDS // self.lines.shape[1], 1)
        for start in range(0, len(nodes), batch_size):
            batch = slice(start, start + batch_size)
            intersection = self.lines.take(code_indices[batch], axis=0)
            intersection &= node_masks.take(nodes[batch], axis=0)
            for bit_value, words, plane in bit_planes:
                sums[batch] += bit_value * np.bitwise_count(
                    intersection[:, words] & plane
                ).sum(axis=1, dtype=np.int32)
        return sums


def find_candidate_cells(
    columns: SparseColumns, layout: BinCodeLayout, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (node, code index) pairs for the stored codes in `slots`, which has one row per node."""
    sorted_slots = np.sort(slots, axis=1).ravel()
    starts, stops = np.searchsorted(
        columns.codes, [sorted_slots << layout.bits, sorted_slots + 1 << layout.bits]
    )
    return (np.arange(len(sorted_slots)) // slots.shape[1]).repeat(
        stops - starts
    ), concat_ranges(starts, stops)


def _iter_bit_planes(
    counts: np.ndarray,
) -> Iterator[tuple[np.int64, slice | np.ndarray, np.ndarray]]:
    """Yield each non-empty bit plane of `counts` as (bit value, index covering its non-zero words, those words)."""
    max_count = int(counts.max())
    padded = np.zeros((len(counts) + 63) // 64 * 64, np.min_scalar_type(max_count))
    padded[: len(counts)] = counts
    for power in range(max_count.bit_length()):
        plane = np.packbits(padded & 2**power != 0, bitorder="little").view("<u8")
        if len(words := np.flatnonzero(plane)):
            words = (
                words
                if len(words) <= _PICKED_SHARE * words[-1]
                else slice(words[-1] + 1)
            )
            yield np.int64(2**power), words, plane[words]

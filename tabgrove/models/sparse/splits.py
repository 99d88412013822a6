"""Find the best split for each node from a sparse histogram.

All sums are integers, so the splits do not depend on how the rows were partitioned.
"""

from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np

from tabgrove.models.histograms import GAIN_TOLERANCE
from tabgrove.models.sparse.binning import BinCodeLayout
from tabgrove.models.sparse.columns import Histogram, find_run_starts

# A search needs over ten times the memory of its cells, so it runs on slot-aligned chunks of about this many cells.
MAX_SEARCHED_CELLS = 20_000


class SplitCriterion(Protocol):
    """A learner's rules for evaluating nodes, given their summed statistics along the first axis."""

    def fills_child(self, sums: np.ndarray) -> np.ndarray:
        """Return whether the rows meet the minimum node size. Must be monotonic as rows are added."""

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the gain of splitting into the given left and right children."""

    def value(self, sums: np.ndarray) -> np.ndarray:
        """Return the predicted value of a node."""


class Splits(NamedTuple):
    """The best split found for each node, with the highest bin `code` and the sums of its left child.

    A node with no valid split has a `gain` of -inf.
    """

    gain: np.ndarray
    code: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray

    @classmethod
    def none(cls, totals: np.ndarray) -> "Splits":
        """Return a result with no split for any of the nodes in `totals`."""
        node_count = totals.shape[1]
        return cls(
            np.full(node_count, -np.inf),
            np.full(node_count, -1),
            np.zeros(node_count, np.bool_),
            np.zeros_like(totals),
        )

    @property
    def is_made(self) -> np.ndarray:
        """Whether each split's gain exceeds `GAIN_TOLERANCE`."""
        return self.gain > GAIN_TOLERANCE

    def of_nodes(self, nodes: slice) -> "Splits":
        return Splits(*(field[..., nodes] for field in self))

    def or_better(self, other: "Splits") -> "Splits":
        """Return the better split for each node. The two candidates must come from different slots."""
        other_is_better = (other.gain > self.gain) | (
            (other.gain == self.gain) & (other.code < self.code)
        )
        return Splits(
            *(
                np.where(other_is_better, candidate, current)
                for current, candidate in zip(self, other)
            )
        )


def find_best_splits(
    histogram: Histogram,
    totals: np.ndarray,
    layout: BinCodeLayout,
    criterion: SplitCriterion,
) -> Splits:
    """Find the best split for each node in `totals`. Every slot in the histogram must be complete.

    Missing values are tried on both sides. Ties are broken by slot, then by bin, then by preferring missing values left.
    """
    splits = Splits.none(totals)
    slots = histogram.cells >> layout.bits
    chunk_starts = np.unique(np.searchsorted(slots, slots[::MAX_SEARCHED_CELLS]))
    for start, stop in pairwise([*chunk_starts, len(slots)]):
        chunk_splits = _find_best_slot_splits(
            histogram.where(slice(start, stop)), totals, layout, criterion
        )
        splits = splits.or_better(chunk_splits) if start else chunk_splits
    return splits


def _find_best_slot_splits(
    histogram: Histogram,
    totals: np.ndarray,
    layout: BinCodeLayout,
    criterion: SplitCriterion,
) -> Splits:
    splits = Splits.none(totals)
    cells, sums = _add_empty_bins(histogram, totals, layout, criterion)
    is_missing = layout.bins(cells) == layout.missing_bin
    candidates = np.flatnonzero(~is_missing & (sums[-1] > 0))
    if not len(candidates):
        return splits
    slot_starts = find_run_starts(cells >> layout.bits)
    slot_lengths = np.diff(slot_starts, append=len(cells))
    slot_ends = slot_starts + slot_lengths - 1
    cumulative_sums = np.cumsum(sums, axis=1)
    candidate_slots = np.arange(len(slot_starts)).repeat(slot_lengths)[candidates]
    prefix_sums = (
        cumulative_sums[:, candidates]
        - (cumulative_sums[:, slot_starts] - sums[:, slot_starts])[:, candidate_slots]
    )
    missing_sums = (sums[:, slot_ends] * is_missing[slot_ends])[:, candidate_slots]

    nodes, codes = np.divmod(cells[candidates].repeat(2), layout.size)
    left = np.stack([prefix_sums + missing_sums, prefix_sums], axis=2).reshape(
        len(sums), -1
    )
    right = totals[:, nodes] - left
    gain = np.rint(criterion.gain(left, right) / GAIN_TOLERANCE) * GAIN_TOLERANCE
    gain[~(criterion.fills_child(left) & criterion.fills_child(right))] = -np.inf

    node_starts = find_run_starts(nodes)
    splits.gain[nodes[node_starts]] = np.maximum.reduceat(gain, node_starts)
    tied = np.flatnonzero(gain == splits.gain[nodes])
    best = tied[find_run_starts(nodes[tied])]
    split_nodes = nodes[best]
    (
        splits.code[split_nodes],
        splits.missing_left[split_nodes],
        splits.left[:, split_nodes],
    ) = (codes[best], best % 2 == 0, left[:, best])
    return splits


def _add_empty_bins(
    histogram: Histogram,
    totals: np.ndarray,
    layout: BinCodeLayout,
    criterion: SplitCriterion,
) -> Histogram:
    """Filter to splittable slots and add a cell to each for the rows with no stored entry in it.

    Those rows all go to the same child, so a slot is dropped if it has too few entries to form the other child.
    """
    slot_starts = find_run_starts(histogram.cells >> layout.bits)
    stored_sums = np.add.reduceat(histogram.sums, slot_starts, axis=1)
    is_splittable = criterion.fills_child(stored_sums)
    empty_cells = (
        histogram.cells[slot_starts[is_splittable]] >> layout.bits << layout.bits
        | layout.empty_bin
    )
    empty_sums = totals[:, empty_cells // layout.size] - stored_sums[:, is_splittable]
    cells, sums = histogram.where(
        is_splittable.repeat(np.diff(slot_starts, append=len(histogram.cells)))
    )
    insert_positions = np.searchsorted(cells, empty_cells)
    return Histogram(
        np.insert(cells, insert_positions, empty_cells),
        np.insert(sums, insert_positions, empty_sums, axis=1),
    )

"""Binned rows in compressed sparse column (CSC) format, with histograms over the stored entries only."""

from typing import NamedTuple

import numpy as np

from tabgrove.models.blocks import Block
from tabgrove.models.sparse.binning import BinCodeLayout

# Above this average range length, copying slices is faster than building an index array.
_LONG_RANGE = 200

# Aggregate into a dense table instead of sorting when there are at most this many cells per entry.
_CELLS_PER_ENTRY = 4


class Histogram(NamedTuple):
    """Sparse histogram with one column of `sums` for each of the sorted `cells` (node * layout size + code).

    The last sum is the row count. Rows with no entry in a slot appear in none of its cells; their sums
    are the node total minus the sums of that slot's cells.
    """

    cells: np.ndarray
    sums: np.ndarray

    def where(self, indexer: np.ndarray | slice) -> "Histogram":
        """Select cells by boolean mask, slice or index array."""
        return Histogram(self.cells[indexer], self.sums[:, indexer])


class SparseColumns(NamedTuple):
    """CSC storage with sorted `codes`, where the rows with `codes[i]` are `rows[starts[i]:starts[i + 1]]`.

    Each entry takes four bytes. Trees read a few sampled slots at a time, so a columnar layout only
    has to scan the entries of those slots.
    """

    codes: np.ndarray
    starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of_entries(cls, rows: np.ndarray, codes: np.ndarray) -> "SparseColumns":
        """Build from entries that are already sorted by code."""
        run_starts = find_run_starts(codes)
        return cls(
            codes[run_starts], np.append(run_starts, len(codes)), rows.astype(np.int32)
        )

    @classmethod
    def of_block(cls, block: Block) -> "SparseColumns":
        """Build from the block's `codes`, `starts` and `rows` arrays."""
        return cls(*(block[name] for name in cls._fields))

    def entries(
        self, layout: BinCodeLayout, slots: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and codes of the entries in the sorted `slots` (default: all), ordered by code."""
        if slots is None:
            return self.rows, self.codes.repeat(np.diff(self.starts))
        rows, codes, lengths = self.runs(layout, slots)
        return rows, codes.repeat(lengths)

    def slots(self, layout: BinCodeLayout) -> np.ndarray:
        """Return the slots that have entries, in ascending order."""
        slots = self.codes >> layout.bits
        return slots[find_run_starts(slots)]

    def runs(
        self, layout: BinCodeLayout, slots: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like `entries`, but with run-length encoded codes: return (rows, distinct codes, run lengths)."""
        if slots is None:
            return self.rows.astype(np.intp), self.codes, np.diff(self.starts)
        code_starts, code_stops = np.searchsorted(
            self.codes, [slots << layout.bits, slots + 1 << layout.bits]
        )
        selected = concat_ranges(code_starts, code_stops)
        starts = self.starts[code_starts]
        stops = self.starts[code_stops]
        if (stops - starts).sum() > _LONG_RANGE * len(slots):
            rows = np.concatenate(
                [self.rows[a:b] for a, b in zip(starts.tolist(), stops.tolist())],
                dtype=np.intp,
            )
        else:
            rows = self.rows.take(concat_ranges(starts, stops)).astype(np.intp)
        return (
            rows,
            self.codes[selected],
            self.starts[selected + 1] - self.starts[selected],
        )

    def bins(
        self, layout: BinCodeLayout, slots: np.ndarray, row_count: int
    ) -> np.ndarray:
        """Return a dense bin matrix of shape (len(slots), row_count). `slots` must be sorted."""
        bins = np.full(
            (len(slots), row_count),
            layout.empty_bin,
            np.min_scalar_type(layout.missing_bin),
        )
        rows, codes, lengths = self.runs(layout, slots)
        rows += (np.searchsorted(slots, codes >> layout.bits) * row_count).repeat(
            lengths
        )
        bins.reshape(-1)[rows] = layout.bins(codes).astype(bins.dtype).repeat(lengths)
        return bins

    def histogram(
        self,
        layout: BinCodeLayout,
        nodes: np.ndarray,
        stats: np.ndarray,
        slots: np.ndarray | None,
        candidate_mask: np.ndarray | None = None,
    ) -> Histogram:
        """Sum the per-row `stats` by node and code within `slots`, skipping rows whose node is -1.

        If given, `candidate_mask` has shape (node count, len(slots)) and selects the (node, slot) pairs to include.
        """
        rows, codes, lengths = self.runs(layout, slots)
        n_codes = len(codes)
        n_table_rows = int(nodes.max(initial=0)) + 2
        if candidate_mask is not None:
            slot_indices = np.searchsorted(slots, codes >> layout.bits)
        if n_codes * n_table_rows > _CELLS_PER_ENTRY * len(rows) or not n_codes:
            order = argsort_by_node(nodes.take(rows))
            rows = rows.take(order)
            code_indices = np.arange(n_codes).repeat(lengths).take(order)
            histogram = _sum_by_cell(
                nodes.take(rows) * n_codes + code_indices, stats.take(rows, axis=1)
            )
            if candidate_mask is not None:
                histogram = histogram.where(
                    candidate_mask[
                        histogram.cells // n_codes,
                        slot_indices[histogram.cells % n_codes],
                    ]
                )
        else:
            # The first table row accumulates the entries whose node is -1 and is discarded.
            cells = ((nodes + 1) * n_codes).take(rows)
            cells += np.arange(n_codes).repeat(lengths)
            if candidate_mask is not None:
                cell_mask = np.concatenate(
                    [
                        np.zeros((1, n_codes), np.bool_),
                        candidate_mask[: n_table_rows - 1, slot_indices],
                    ]
                )
                selected = np.flatnonzero(cell_mask.ravel().take(cells))
                rows = rows.take(selected)
                cells = cells.take(selected)
            table = np.zeros((len(stats), n_table_rows * n_codes), np.int64)
            # An unpickled array has its own dtype object, which makes `add.at` 20 times slower without the view.
            for sums, stat in zip(table, stats):
                np.add.at(sums, cells, stat.take(rows).view(np.int64))
            nonempty = np.flatnonzero(table[-1, n_codes:])
            histogram = Histogram(nonempty, table[:, n_codes:].take(nonempty, axis=1))
        node_indices, code_indices = np.divmod(histogram.cells, n_codes or 1)
        return histogram._replace(
            cells=node_indices * layout.size + codes.take(code_indices)
        )


def merge_histograms(*histograms: Histogram) -> Histogram:
    """Merge histograms by summing matching cells."""
    cells, sums = (np.concatenate(parts, axis=-1) for parts in zip(*histograms))
    order = np.argsort(cells, kind="stable")
    return _sum_by_cell(cells.take(order), sums.take(order, axis=1))


def argsort_by_node(nodes: np.ndarray) -> np.ndarray:
    """Return indices stably sorted by node, excluding node -1. Downcasting lets small values sort in linear time."""
    indices = np.flatnonzero(nodes >= 0)
    sort_keys = nodes.take(indices).astype(np.min_scalar_type(nodes.max(initial=0)))
    return indices.take(np.argsort(sort_keys, kind="stable"))


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_first = np.ones(len(keys), np.bool_)
    is_first[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_first)


def _sum_by_cell(cells: np.ndarray, sums: np.ndarray) -> Histogram:
    run_starts = find_run_starts(cells)
    return Histogram(cells.take(run_starts), np.add.reduceat(sums, run_starts, axis=1))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, stop) into one array."""
    lengths = stops - starts
    return np.arange(lengths.sum()) + (stops - np.cumsum(lengths)).repeat(lengths)

"""Histogram aggregation and split finding for one boosting pass.

Each (node, bin) cell holds three sums: gradient, hessian and row count. Gradients and hessians are
quantized to integer multiples of a small unit, so their sums are exact and the same rows produce
the same tree regardless of partitioning. The formulas follow Chen and Guestrin, "XGBoost: A
Scalable Tree Boosting System", KDD 2016.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tabgrove.models.draws import RowSampler

GRADIENT, HESSIAN, ROWS = range(3)

# Gains within this tolerance of each other are tied, and a gain this small is treated as zero.
GAIN_TOLERANCE = 1e-9

# Features present in at most this fraction of rows, like most one-hot slots, use sparse aggregation.
_SPARSE_DENSITY_THRESHOLD = 0.2

# A candidate split of an open node. `bin` is the bin index within the feature.
SPLIT_DTYPE = np.dtype(
    [
        ("node", np.int64),
        ("feature", np.int64),
        ("bin", np.int64),
        ("missing_left", np.bool_),
        ("gain", np.float64),
        ("left", np.int64, 3),
        ("total", np.int64, 3),
    ]
)


class HistogramLayout(NamedTuple):
    """Each feature's bin count (excluding the missing bin), first slot and categorical flag."""

    sizes: np.ndarray
    first_slots: np.ndarray
    is_categorical: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        """Each feature's offset in the global bin index, followed by the total bin count."""
        return np.concatenate([[0], np.cumsum(self.sizes + 1)])


class SplitRules(NamedTuple):
    """Split constraints and scoring parameters. `unit` is the scale factor of the quantized sums."""

    unit: float
    leaf_penalty: float
    split_penalty: float
    min_child_weight: float
    tie_tolerance: float
    relative_ties: bool


def logistic(margin: np.ndarray) -> np.ndarray:
    """Return the probability of class 1, without overflowing for any margin."""
    return np.exp(-np.logaddexp(0, -margin))


def total_log_loss(
    margin: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float:
    """Return the total log loss, given the positive and negative row counts at each margin."""
    return (
        positives * np.logaddexp(0, -margin) + negatives * np.logaddexp(0, margin)
    ).sum()


def gradient_sums(
    margin: np.ndarray, positives: np.ndarray, negatives: np.ndarray, unit: float
) -> np.ndarray:
    """Return the quantized gradient sum, quantized hessian sum and row count at each margin."""
    p = logistic(margin)
    row_counts = positives + negatives
    p0, p1, hessian = np.rint(np.stack([1 - p, p, p * (1 - p)]) / unit).astype(np.int64)
    return np.stack([negatives * p1 - positives * p0, row_counts * hessian, row_counts])


def draw_sample(block: dict, share: float, seed: Sequence[int], unit: float) -> dict:
    """Sample each row of a block with probability `share` and return the sample's `bins` and `sums`."""
    counts = np.concatenate([block["positives"], block["negatives"]]).astype(np.int64)
    if share < 1:
        nonzero = np.flatnonzero(counts)
        counts[nonzero] = RowSampler(
            np.concatenate([block["keys"], ~block["keys"]])[nonzero],
            counts[nonzero],
            share,
        )(seed)
    counts = counts.reshape(2, -1)
    sampled = np.flatnonzero(counts.any(axis=0))
    sums = gradient_sums(
        block["margin"].take(sampled), *counts.take(sampled, axis=1), unit
    )
    return {"bins": block["bins"].take(sampled, axis=1), "sums": sums}


def route_rows(
    routing: np.ndarray,
    steps: int,
    bins: np.ndarray,
    node_indices: np.ndarray | int = 0,
) -> np.ndarray:
    """Return the node each row (a column of `bins`) reaches after `steps` steps from `node_indices`.

    `routing` has one column per node: feature, lowest bin, highest bin and left child index. Rows
    within that inclusive bin range go to the right child, which directly follows the left child.
    """
    feature, low, high, left_child = routing
    row_count = bins.shape[1]
    offsets = feature * row_count
    rows = np.arange(row_count)
    node_indices = node_indices + np.zeros(row_count, np.intp)
    for _ in range(steps):
        row_bins = bins.take(offsets.take(node_indices) + rows)
        node_indices = left_child.take(node_indices) + (
            (row_bins >= low.take(node_indices)) & (row_bins <= high.take(node_indices))
        )
    return node_indices


def histogram_of(
    sample: dict, nodes: np.ndarray, features: Sequence[int], layout: HistogramLayout
) -> np.ndarray:
    """Build the histogram of `features` for a sample, skipping rows with a negative node index.

    A histogram has one column per cell: the cell ID (node * total bins + bin), then its three sums.
    Empty cells are omitted, so its size is bounded by both the row count and the bin count.
    """
    rows = np.flatnonzero(nodes >= 0)
    nodes = nodes.take(rows)
    sums = sample["sums"].take(rows, axis=1)
    starts = layout.starts
    parts, node_sums = [], None
    for feature in features:
        missing_bin = int(layout.sizes[feature])
        bins = sample["bins"][feature].take(rows)
        width = missing_bin + 1
        is_present = bins != missing_bin
        if np.count_nonzero(is_present) > _SPARSE_DENSITY_THRESHOLD * len(rows):
            part = _sum_by_cell(nodes * width + bins, sums)
        else:
            # Derive the missing bin as the node total minus the other bins, to avoid scanning missing rows.
            node_sums = _sum_by_cell(nodes, sums) if node_sums is None else node_sums
            present = np.flatnonzero(is_present)
            offsets = nodes.take(present) * width
            present_sums = sums.take(present, axis=1)
            cells = [
                offsets + bins.take(present),
                offsets + missing_bin,
                node_sums[0] * width + missing_bin,
            ]
            part = _sum_by_cell(
                np.concatenate(cells),
                np.concatenate([present_sums, -present_sums, node_sums[1:]], axis=1),
            )
        node, bin_no = np.divmod(part[0], width)
        part[0] = node * starts[-1] + starts[feature] + bin_no
        parts.append(part)
    return np.concatenate(parts, axis=1)


def merge(*histograms: np.ndarray) -> np.ndarray:
    """Sum histograms into one, sorted by cell ID."""
    combined = np.concatenate(histograms, axis=1)
    return _sum_by_cell(combined[0], combined[1:])


def by_nodes(
    histogram: np.ndarray, layout: HistogramLayout, nodes_each: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split a merged histogram into (chunk ID, chunk) pairs, each covering a range of `nodes_each` nodes."""
    chunk_ids = histogram[0] // (layout.starts[-1] * nodes_each)
    chunk_starts = _run_starts(chunk_ids)
    return zip(
        chunk_ids[chunk_starts].tolist(), np.split(histogram, chunk_starts[1:], axis=1)
    )


def in_pieces(
    histogram: np.ndarray, layout: HistogramLayout, piece_bins: int
) -> Iterator[tuple[tuple, np.ndarray]]:
    """Split a histogram into chunks keyed by (node, feature, bin range). A separate missing bin is range -1."""
    node, feature, bin_no = _decode_cells(histogram[0], layout)
    is_missing_chunk = (bin_no == layout.sizes[feature]) & (
        layout.sizes[feature] >= piece_bins
    )
    keys = np.stack(
        [node, feature, np.where(is_missing_chunk, -1, bin_no // piece_bins)], axis=1
    )
    chunk_starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
    return zip(
        map(tuple, keys[chunk_starts].tolist()),
        np.split(histogram, chunk_starts[1:], axis=1),
    )


def compute_boundary_sums(
    chunk_sums: Mapping[tuple, np.ndarray],
) -> dict[tuple, np.ndarray]:
    """For each chunk, return its node and feature's sums over earlier ranges, the missing bin and all bins."""
    boundary_sums, zeros = {}, np.zeros(3, np.int64)
    for (node, feature), keys in groupby(sorted(chunk_sums), key=lambda key: key[:2]):
        keys, prefix_sum = list(keys), zeros
        missing = chunk_sums.get((node, feature, -1), zeros)
        total = sum(chunk_sums[key] for key in keys)
        for key in keys:
            boundary_sums[key] = np.stack([prefix_sum, missing, total])
            prefix_sum = prefix_sum + (chunk_sums[key] if key[2] >= 0 else 0)
    return boundary_sums


def contenders(
    histogram: np.ndarray,
    layout: HistogramLayout,
    rules: SplitRules,
    allowed: np.ndarray,
    around: np.ndarray | None = None,
) -> np.ndarray:
    """Return the candidate splits tied for the highest gain at each node of a merged histogram.

    `allowed[node, slot]` masks the slots a node may split on; a single row applies to all nodes.
    Every node gets an entry, with a gain of -inf if it cannot be split. For a chunk that holds only
    some of a feature's bins, pass its sums from `compute_boundary_sums` as `around`.
    """
    node, feature, bin_no = _decode_cells(histogram[0], layout)
    sums = histogram[1:].T
    group_starts = _run_starts(node * len(layout.sizes) + feature)
    lengths = np.diff(group_starts, append=len(node))
    last_index = (group_starts + lengths - 1).repeat(lengths)

    cumulative = np.cumsum(sums, axis=0)
    prefix_sums = cumulative - (cumulative - sums)[group_starts].repeat(lengths, axis=0)
    total = prefix_sums[last_index]
    is_missing = bin_no == layout.sizes[feature]
    missing = np.where(is_missing[last_index, None], sums[last_index], 0)
    if around is not None:
        prefix_sums = prefix_sums + around[0]
        missing = missing + around[1]
        total = np.broadcast_to(around[2], total.shape)
    is_categorical = layout.is_categorical[feature]

    # Each cell yields two candidates: missing values left, and missing values right. A categorical
    # split sends its category right and everything else left, so only the first applies.
    left = np.stack(
        [
            np.where(is_categorical[:, None], total - sums, prefix_sums + missing),
            prefix_sums,
        ],
        axis=1,
    )
    right = total[:, None] - left
    slot = layout.first_slots[feature] + np.where(is_categorical, bin_no, 0)
    is_eligible = ~is_missing
    is_eligible[is_eligible] = allowed[
        node[is_eligible] % len(allowed), slot[is_eligible]
    ]
    min_child_sums = np.minimum(left, right)
    is_valid = (min_child_sums[..., ROWS] > 0) & (
        min_child_sums[..., HESSIAN] * rules.unit >= rules.min_child_weight
    )
    is_valid &= np.stack([is_eligible, is_eligible & ~is_categorical], axis=1)
    improvement = (
        structure_score(left, rules)
        + structure_score(right, rules)
        - structure_score(total, rules)[:, None]
    )
    gain = np.where(is_valid, improvement / 2 - rules.split_penalty, -np.inf).ravel()

    cell, side = np.divmod(_near_best_indices(node.repeat(2), gain, rules), 2)
    splits = np.empty(len(cell), SPLIT_DTYPE)
    splits["node"], splits["feature"], splits["bin"] = (
        node[cell],
        feature[cell],
        bin_no[cell],
    )
    splits["missing_left"], splits["gain"] = side == 0, gain[2 * cell + side]
    splits["left"], splits["total"] = left[cell, side], total[cell]
    # Deduplicate consecutive equal gains: only the first can win the tie-break, and many rare categories tie.
    is_duplicate = (splits["node"][1:] == splits["node"][:-1]) & (
        splits["gain"][1:] == splits["gain"][:-1]
    )
    return splits[np.concatenate([[True], ~is_duplicate])]


def select_best_splits(splits: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Return each node's highest-gain split, taking the first candidate on ties.

    `splits` must be in tie-break order: by node, feature and bin, with missing-left first.
    """
    tied = splits[_near_best_indices(splits["node"], splits["gain"], rules)]
    return tied[_run_starts(tied["node"])]


def structure_score(sums: np.ndarray, rules: SplitRules) -> np.ndarray:
    """Return twice the loss reduction of a leaf with the given sums, which lie along the last axis."""
    gradient = sums[..., GRADIENT] * rules.unit
    hessian = sums[..., HESSIAN] * rules.unit
    return gradient**2 / np.maximum(hessian + rules.leaf_penalty, rules.unit)


def _sum_by_cell(cells: np.ndarray, sums: np.ndarray) -> np.ndarray:
    if len(cells) and cells.max() < 16 * len(cells):
        cell_ids = np.arange(cells.max() + 1)
        positions = cells
    else:
        cell_ids, positions = np.unique(cells, return_inverse=True)
    histogram = np.zeros((1 + len(sums), len(cell_ids)), np.int64)
    histogram[0] = cell_ids
    # An unpickled array has its own dtype instance, which makes `add.at` 20 times slower without the view.
    for totals, values in zip(histogram[1:], sums.view(np.int64)):
        np.add.at(totals, positions, values)
    return histogram.compress(histogram[1 + ROWS] > 0, axis=1)


def _decode_cells(
    cells: np.ndarray, layout: HistogramLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = layout.starts
    node, position = np.divmod(cells, starts[-1])
    feature = np.searchsorted(starts, position, side="right") - 1
    return node, feature, position - starts[feature]


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1))


def _near_best_indices(
    nodes: np.ndarray, gains: np.ndarray, rules: SplitRules
) -> np.ndarray:
    node_starts = _run_starts(nodes)
    max_gains = np.maximum.reduceat(gains, node_starts).repeat(
        np.diff(node_starts, append=len(nodes))
    )
    tolerance = rules.tie_tolerance * (np.abs(max_gains) if rules.relative_ties else 1)
    return np.flatnonzero(gains >= max_gains - tolerance)

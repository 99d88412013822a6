"""Level-wise tree growth on sparse blocks, where each pass adds one level to every tree.

Each task aggregates its own rows and emits only histograms. Small histograms are collected to the
driver. Larger ones are partitioned by node and slot, then merged and searched on the executors, so no
process ever holds all slots of a wide vector. When growing a single tree whose open nodes are small
enough, each remaining subtree is grown within one task. All strategies produce identical trees.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabgrove.models.blocks import Block
from tabgrove.models.draws import mix64
from tabgrove.models.growth import MAX_COLLECTED_CELLS, map_node_groups
from tabgrove.models.nodes import Node
from tabgrove.models.slots import slot_name
from tabgrove.models.sparse import bitsets
from tabgrove.models.sparse.binning import BinCodeLayout, SlotBins
from tabgrove.models.sparse.columns import (
    Histogram,
    SparseColumns,
    merge_histograms,
    argsort_by_node,
)
from tabgrove.models.sparse.splits import SplitCriterion, Splits, find_best_splits

# Maximum total histogram cells collected to the driver, and the target maximum for one task to search.
MAX_CELLS = 1_000_000

# A task flushes its histogram and starts a new one once it exceeds this many cells.
MAX_HELD_CELLS = 250_000

# Maximum cells per shuffle record, because PySpark buffers up to 1,000 records before a shuffle write.
MAX_DEALT_CELLS = 4_000

# Up to this many partitions, the best splits are reduced directly instead of through a shuffle.
_DIRECT_PIECES = 64

# Maximum typical-size rows in a subtree grown by one task, and minimum remaining levels to justify the shuffle.
MAX_SUBTREE_ROWS = 100_000
_MIN_SUBTREE_LEVELS = 3

# Up to this many (row, split slot) pairs, tree traversal materializes a block's bins as a dense matrix.
MAX_LAID_OUT_BINS = 50_000_000


class TreeGrowthConfig(NamedTuple):
    """All inputs to tree growth other than the training rows.

    `amounts` takes a block and tree numbers and returns each distinct row's statistics for each tree.
    Every slot is a split candidate unless restricted by one of two callbacks that take a tree number.
    `slots` lists a few candidates per node. `admits` is for when there are too many to list: it returns
    a mask over (node, slot) pairs. All nodes in one call belong to the same level.

    When the statistics are a row's sample counts for class 1 and for both classes, `draws` returns the
    sample counts for the given keys and counts. Together with `slots`, it enables counting with `bitsets`.
    """

    space: BinCodeLayout
    criterion: SplitCriterion
    max_depth: int
    n_amounts: int
    amounts: Callable[[Block, Sequence[int]], Iterable[np.ndarray]]
    slots: Callable[[int, Sequence[int]], np.ndarray] | None = None
    admits: Callable[[int, np.ndarray, np.ndarray], np.ndarray] | None = None
    draws: (
        Callable[[np.ndarray, np.ndarray, Sequence[int]], Iterable[np.ndarray]] | None
    ) = None


class Level(NamedTuple):
    """The nodes at one depth, with their totals and splits."""

    node_nos: np.ndarray
    totals: np.ndarray
    splits: Splits

    @property
    def depth(self) -> int:
        return int(self.node_nos[0]).bit_length() - 1

    def children(self) -> "Level":
        """Return the next level, with no splits yet."""
        is_split = self.splits.is_made
        left = self.splits.left[:, is_split]
        totals = np.stack([left, self.totals[:, is_split] - left], axis=2).reshape(
            len(left), -1
        )
        return Level(
            (2 * self.node_nos[is_split, None] + [0, 1]).ravel(),
            totals,
            Splits.none(totals),
        )

    def descend(
        self, columns: SparseColumns, layout: BinCodeLayout, nodes: np.ndarray
    ) -> np.ndarray:
        """Map each row's node index in this level to its index in the next, or to -1 once it reaches a leaf.

        All rows first take the default branch. Only rows with an entry in their node's split slot are then updated.
        """
        is_split, (_, codes, missing_left, _) = self.splits.is_made, self.splits

        def get_child_index(
            parents: np.ndarray | slice, bins: np.ndarray | int
        ) -> np.ndarray:
            goes_right = np.where(
                bins == layout.missing_bin,
                ~missing_left[parents],
                bins > layout.bins(codes)[parents],
            )
            return (2 * np.cumsum(is_split) - 2)[parents] + goes_right

        next_nodes = np.append(
            np.where(is_split, get_child_index(slice(None), layout.empty_bin), -1), -1
        ).take(nodes)
        split_slots = np.append(np.where(is_split, codes >> layout.bits, -1), -1)
        rows, entry_codes = columns.entries(layout, np.unique(split_slots)[1:])
        matches = np.flatnonzero(
            entry_codes >> layout.bits == split_slots.take(nodes.take(rows))
        )
        rows = rows.take(matches)
        next_nodes[rows] = get_child_index(
            nodes.take(rows), layout.bins(entry_codes.take(matches))
        )
        return next_nodes


class BinnedNode(NamedTuple):
    """A finalized node. `code` is the highest bin code that goes left, or None for a leaf."""

    tree_no: int
    node_no: int
    value: float
    code: int | None
    missing_left: bool


class GrownTree(NamedTuple):
    """A tree or subtree stored by level. During growth, the last level holds the open nodes."""

    tree_no: int
    levels: list[Level]

    def is_open(self, max_depth: int) -> bool:
        return len(self.levels[-1].node_nos) > 0 and self.levels[-1].depth < max_depth

    def split(self, totals: np.ndarray, splits: Splits) -> None:
        """Apply `splits` to the open nodes and append their children as a new level."""
        self.levels[-1] = Level(self.levels[-1].node_nos, totals, splits)
        self.levels.append(self.levels[-1].children())

    def locate(
        self, columns: SparseColumns, layout: BinCodeLayout, stats: np.ndarray
    ) -> np.ndarray:
        """Return the index of each row's open node, or -1 if the row is in none or was not sampled."""
        n_closed = sum(len(level.node_nos) for level in self.levels[:-1])
        positions = self._reached(columns, stats.shape[1], layout) + 1 - n_closed
        return np.maximum(positions, 0) * (stats[-1] > 0) - 1

    def answers(
        self,
        columns: SparseColumns,
        row_count: int,
        layout: BinCodeLayout,
        criterion: SplitCriterion,
    ) -> np.ndarray:
        """Return the predicted leaf value for each row."""
        values = np.concatenate(
            [criterion.value(level.totals) for level in self.levels]
        )
        return values.take(self._reached(columns, row_count, layout))

    def _reached(
        self, columns: SparseColumns, row_count: int, layout: BinCodeLayout
    ) -> np.ndarray:
        """Return each row's terminal node, indexed consecutively across all levels."""
        fields = zip(
            *(
                (level.splits.is_made, level.splits.code, level.splits.missing_left)
                for level in self.levels
            )
        )
        is_split, codes, missing_left = map(np.concatenate, fields)
        slots = np.unique(codes[is_split] >> layout.bits)
        node_idx = np.zeros(row_count, np.intp)
        if not len(slots):
            return node_idx
        if len(slots) * row_count > MAX_LAID_OUT_BINS:
            nodes, level_start = node_idx, 0
            for level in self.levels:
                node_idx = np.where(nodes >= 0, level_start + nodes, node_idx)
                level_start = level_start + len(level.node_nos)
                nodes = level.descend(columns, layout, nodes)
            return node_idx
        bins = columns.bins(layout, slots, row_count)
        rows = np.arange(row_count)
        offsets = (
            np.where(is_split, np.searchsorted(slots, codes >> layout.bits), 0)
            * row_count
        )
        # Bins in (low, high] go right. A leaf has an empty range and is its own left child.
        low = layout.bins(codes).astype(bins.dtype)
        high = np.where(is_split, layout.missing_bin - missing_left, 0).astype(
            bins.dtype
        )
        left_child = np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split))
        )
        row_bins = bins[np.searchsorted(slots, codes[0] >> layout.bits)]
        node_idx = 1 + ((row_bins > low[0]) & (row_bins <= high[0]))
        for _ in self.levels[2:]:
            row_bins = bins.take(offsets.take(node_idx) + rows)
            node_idx = left_child.take(node_idx) + (
                (row_bins > low.take(node_idx)) & (row_bins <= high.take(node_idx))
            )
        return node_idx

    def coded_nodes(self, criterion: SplitCriterion) -> list[BinnedNode]:
        """Return all nodes, ordered by node number."""
        nodes = []
        for node_nos, totals, splits in self.levels:
            codes = np.where(splits.is_made, splits.code, None)
            columns = node_nos, criterion.value(totals), codes, splits.missing_left
            nodes += [
                BinnedNode(self.tree_no, *node)
                for node in zip(*(values.tolist() for values in columns))
            ]
        return nodes


def grow_trees(
    config: TreeGrowthConfig, blocks: RDD, tree_nos: Sequence[int], row_weight: float
) -> list[GrownTree]:
    """Grow one tree for each of `tree_nos`. `row_weight` is the size of a row relative to a typical row."""
    zero_totals = np.zeros((config.n_amounts, 1), np.int64)
    trees = [
        GrownTree(
            tree_no, [Level(np.array([1]), zero_totals, Splits.none(zero_totals))]
        )
        for tree_no in tree_nos
    ]
    while open_trees := [tree for tree in trees if tree.is_open(config.max_depth)]:
        frontier = open_trees[0].levels[-1]
        is_worth_shuffling = (
            len(trees) == 1
            and 0 < frontier.depth <= config.max_depth - _MIN_SUBTREE_LEVELS
        )
        if (
            is_worth_shuffling
            and frontier.totals[-1].max() * row_weight <= MAX_SUBTREE_ROWS
        ):
            return [_grow_subtrees(config, blocks, trees[0], row_weight)]
        step = _LevelStep(config, open_trees)
        step.settle(*_find_level_splits(step, blocks))
    return trees


def to_node_rows(nodes: Sequence[BinnedNode], bins: SlotBins) -> list[Node]:
    """Convert binned nodes to node table rows, decoding each code into a slot name and threshold."""
    thresholds = bins.thresholds({node.code for node in nodes} - {None})
    rows = []
    for tree_no, node_no, value, code, missing_left in nodes:
        rule = (
            ()
            if code is None
            else (
                slot_name(code >> bins.space.bits),
                None,
                0.0,
                thresholds[code],
                missing_left,
            )
        )
        rows.append(Node(tree_no, node_no, *rule, node_value=value))
    return rows


class _LevelStep:
    """Grows one level of a group of trees, whose open nodes are indexed consecutively across trees.

    Each task computes a histogram and a delta to add to the node totals. Only roots need the delta,
    since other nodes get their totals from their parent's split.
    """

    def __init__(self, config: TreeGrowthConfig, trees: Sequence[GrownTree]):
        self.plan, self.trees = config, trees
        self.slots = [
            config.slots
            and config.slots(tree.tree_no, tree.levels[-1].node_nos.tolist())
            for tree in trees
        ]
        self.firsts = np.cumsum([0, *(len(tree.levels[-1].node_nos) for tree in trees)])
        self.totals = np.concatenate([tree.levels[-1].totals for tree in trees], axis=1)

    def most_cells(self) -> int:
        """Return an upper bound on the number of cells in this step's histogram."""
        layout = self.plan.space
        max_slots = max(
            layout.width if slots is None else slots.shape[1] for slots in self.slots
        )
        return int(self.firsts[-1]) * min(
            layout.used_codes, max_slots * layout.missing_bin
        )

    def measure(
        self, blocks: Iterable[Block]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | int]]:
        """Aggregate a partition's blocks into partial results whose size does not grow with the block count."""
        partials = {}
        totals = np.zeros((self.plan.n_amounts, len(self.trees)), np.int64)
        is_root = self.trees[0].levels[-1].depth == 0

        def flush() -> tuple[np.ndarray, np.ndarray, np.ndarray | int]:
            cells, sums = (
                np.concatenate(fields, axis=-1) for fields in zip(*partials.values())
            )
            totals_delta = totals.copy() if is_root else 0
            partials.clear()
            totals.fill(0)
            return cells, sums, totals_delta

        for block in blocks:
            use_bitsets = (
                self.plan.draws
                and self.plan.slots
                and len(block["codes"]) <= bitsets.MAX_CODES
            )
            for tree_idx, partial, total in (
                self._by_bits if use_bitsets else self._by_entries
            )(block, is_root):
                partials[tree_idx] = (
                    merge_histograms(partials[tree_idx], partial)
                    if tree_idx in partials
                    else partial
                )
                totals[:, tree_idx] += total
            if (
                sum(len(partial.cells) for partial in partials.values())
                > MAX_HELD_CELLS
            ):
                yield flush()
        if partials:
            yield flush()

    def _by_entries(
        self, block: Block, is_root: bool
    ) -> Iterator[tuple[int, Histogram, np.ndarray | int]]:
        """Yield (tree index, block histogram, totals delta) for each tree by scanning the stored entries."""
        columns = SparseColumns.of_block(block)
        layout = self.plan.space
        for tree_idx, stats in enumerate(
            self.plan.amounts(block, [tree.tree_no for tree in self.trees])
        ):
            partial = self.histogram(
                tree_idx,
                columns,
                self.trees[tree_idx].locate(columns, layout, stats),
                stats,
            )
            yield tree_idx, partial, stats.sum(axis=1) if is_root else 0

    def _by_bits(
        self, block: Block, is_root: bool
    ) -> Iterator[tuple[int, Histogram, np.ndarray | int]]:
        """Like `_by_entries`, but per class using bitsets. Frequent rows come first to keep high bit planes short."""
        columns = SparseColumns.of_block(block)
        layout = self.plan.space
        order = np.argsort(-block["counts"])
        candidates = [
            bitsets.find_candidate_cells(columns, layout, slots) for slots in self.slots
        ]
        for label in np.unique(block["labels"]):
            rows = order[block["labels"][order] == label]
            unit_stats = np.array([label, 1], np.int64)
            row_sets = bitsets.RowSets.of_rows(columns, len(order), rows)
            samples = self.plan.draws(
                block["keys"][rows],
                block["counts"][rows],
                [tree.tree_no for tree in self.trees],
            )
            for tree_idx, (tree, (nodes, code_indices), weights) in enumerate(
                zip(self.trees, candidates, samples)
            ):
                node_masks = row_sets.everyone()
                for splits in (level.splits for level in tree.levels[:-1]):
                    node_masks = row_sets.children(
                        layout, node_masks[splits.is_made], splits.code[splits.is_made]
                    )
                counts = row_sets.counted(node_masks, nodes, code_indices, weights)
                cells = (self.firsts[tree_idx] + nodes) * layout.size + row_sets.codes[
                    code_indices
                ]
                partial = Histogram(cells, np.outer(unit_stats, counts)).where(
                    counts > 0
                )
                yield tree_idx, partial, unit_stats * weights.sum() if is_root else 0

    def histogram(
        self,
        tree_idx: int,
        columns: SparseColumns,
        nodes: np.ndarray,
        stats: np.ndarray,
    ) -> Histogram:
        layout = self.plan.space
        tree = self.trees[tree_idx]
        slot_filter = self.plan.admits
        node_nos = tree.levels[-1].node_nos
        slots = None
        candidate_mask = None
        if (node_slots := self.slots[tree_idx]) is not None:
            slots, slot_indices = np.unique(node_slots, return_inverse=True)
            candidate_mask = np.zeros((len(node_nos), len(slots)), np.bool_)
            candidate_mask[
                np.arange(len(node_nos))[:, None],
                slot_indices.reshape(node_slots.shape),
            ] = True
        elif slot_filter and 0 < len(node_nos) * len(
            stored_slots := columns.slots(layout)
        ) <= len(columns.rows):
            # With this few (node, slot) pairs, filtering up front is cheaper than summing entries that no node uses.
            candidate_mask = slot_filter(
                tree.tree_no,
                node_nos.repeat(len(stored_slots)),
                np.tile(stored_slots, len(node_nos)),
            )
            candidate_mask = candidate_mask.reshape(len(node_nos), -1)
            slot_filter = None
            slots = stored_slots[candidate_mask.any(axis=0)]
            candidate_mask = candidate_mask[:, candidate_mask.any(axis=0)]
        histogram = columns.histogram(layout, nodes, stats, slots, candidate_mask)
        if slot_filter and len(histogram.cells):
            cell_nodes, cell_slots = np.divmod(
                histogram.cells >> layout.bits, layout.width
            )
            histogram = histogram.where(
                slot_filter(tree.tree_no, node_nos[cell_nodes], cell_slots)
            )
        return histogram._replace(
            cells=histogram.cells + self.firsts[tree_idx] * layout.size
        )

    def search(
        self, cells: np.ndarray, sums: np.ndarray, totals_delta: np.ndarray | int = 0
    ) -> tuple[np.ndarray, Splits]:
        totals = self.totals + totals_delta
        return totals, find_best_splits(
            Histogram(cells, sums), totals, self.plan.space, self.plan.criterion
        )

    def settle(self, totals: np.ndarray, splits: Splits) -> None:
        for tree, (start, stop) in zip(self.trees, pairwise(self.firsts)):
            tree.split(totals[:, start:stop], splits.of_nodes(slice(start, stop)))


def _find_level_splits(step: _LevelStep, blocks: RDD) -> tuple[np.ndarray, Splits]:
    """Compute the totals and best splits of the open nodes in a single pass."""
    partials_rdd = blocks.mapPartitions(step.measure)
    n_tasks = blocks.getNumPartitions()
    max_cells = step.most_cells()
    no_splits = step.totals, Splits.none(step.totals)
    if max_cells <= MAX_HELD_CELLS and n_tasks * max_cells <= min(
        MAX_CELLS, MAX_COLLECTED_CELLS * len(step.trees)
    ):
        partials = partials_rdd.collect()
        return step.search(*_merge_partial_stats(*partials)) if partials else no_splits
    n_partitions = max(
        ceil(max_cells / MAX_CELLS), min(n_tasks, blocks.context.defaultParallelism)
    )
    bits = step.plan.space.bits

    def partition_histogram(partial: tuple) -> Iterator[tuple[int, tuple]]:
        *histogram, totals_delta = partial
        partition_ids = (
            mix64((histogram[0] >> bits).view(np.uint64)) % np.uint64(n_partitions)
        ).view(np.int64)
        for partition_id, indices in enumerate(
            _group_indices_by_node(partition_ids, n_partitions)
        ):
            for start in range(0, len(indices) or 1, MAX_DEALT_CELLS):
                chunk = Histogram(*histogram).where(
                    indices[start : start + MAX_DEALT_CELLS]
                )
                yield partition_id, (*chunk, 0 if start else totals_delta)

    def search_partition(
        records: Iterable[tuple[int, tuple]],
    ) -> Iterator[tuple[np.ndarray, Splits]]:
        buffer, pending_cells = [], 0
        for _, partial in records:
            buffer.append(partial)
            pending_cells += len(partial[0])
            if pending_cells > MAX_HELD_CELLS:
                buffer = [_merge_partial_stats(*buffer)]
                pending_cells = 0
        if buffer:
            yield step.search(*_merge_partial_stats(*buffer))

    def merge_best(acc: tuple, other: tuple) -> tuple:
        # Every partition has the totals of all nodes, but the fold's zero value lacks the root totals.
        return acc[0] if acc[0].any() else other[0], acc[1].or_better(other[1])

    # Avoid `reduceByKey`: its map-side combine would merge each task's chunks back together.
    results = (
        partials_rdd.flatMap(partition_histogram)
        .partitionBy(n_partitions, int)
        .mapPartitions(search_partition)
    )
    return (
        results.fold(no_splits, merge_best)
        if n_partitions <= _DIRECT_PIECES
        else results.treeAggregate(no_splits, merge_best, merge_best)
    )


def _merge_partial_stats(*partials: tuple) -> tuple:
    return *merge_histograms(*(partial[:2] for partial in partials)), sum(
        partial[2] for partial in partials
    )


def _group_indices_by_node(nodes: np.ndarray, n_nodes: int) -> list[np.ndarray]:
    order = argsort_by_node(nodes)
    return np.split(order, np.searchsorted(nodes.take(order), np.arange(1, n_nodes)))


def _grow_subtrees(
    config: TreeGrowthConfig, blocks: RDD, tree: GrownTree, row_weight: float
) -> GrownTree:
    """Shuffle each open node's rows to a single task and grow its subtree locally."""
    layout, roots = config.space, tree.levels[-1]
    n_roots = len(roots.node_nos)

    def partition_by_node(block: Block) -> Iterator[tuple[int, tuple]]:
        columns, [stats] = SparseColumns.of_block(block), config.amounts(
            block, [tree.tree_no]
        )
        nodes, (rows, codes) = tree.locate(columns, layout, stats), columns.entries(
            layout
        )
        local_indices = np.zeros(len(nodes), np.int32)
        by_node = zip(
            _group_indices_by_node(nodes, n_roots),
            _group_indices_by_node(nodes.take(rows), n_roots),
        )
        for node, (node_rows, entries) in enumerate(by_node):
            local_indices[node_rows] = np.arange(len(node_rows))
            yield node, (
                local_indices.take(rows.take(entries)),
                codes.take(entries),
                stats.take(node_rows, axis=1),
            )

    def grow_subtree(node: int, chunks: list[tuple]) -> list[tuple]:
        rows, codes, stats = zip(*chunks)
        offsets = np.cumsum([0, *(chunk.shape[1] for chunk in stats)])
        rows, codes = np.concatenate(
            [chunk + offset for chunk, offset in zip(rows, offsets)]
        ), np.concatenate(codes)
        order, stats = np.argsort(codes, kind="stable"), np.concatenate(stats, axis=1)
        columns = SparseColumns.of_entries(rows.take(order), codes.take(order))
        root_slice = slice(node, node + 1)
        root = Level(
            roots.node_nos[root_slice],
            roots.totals[:, root_slice],
            roots.splits.of_nodes(root_slice),
        )
        subtree = GrownTree(tree.tree_no, [root])
        nodes = np.zeros(offsets[-1], np.int64)
        while subtree.is_open(config.max_depth):
            step = _LevelStep(config, [subtree])
            step.settle(*step.search(*step.histogram(0, columns, nodes, stats)))
            nodes = subtree.levels[-2].descend(columns, layout, nodes)
        return [
            (level.node_nos, level.totals, *level.splits) for level in subtree.levels
        ]

    subtrees = map_node_groups(
        blocks.flatMap(partition_by_node),
        (roots.totals[-1] * row_weight).tolist(),
        grow_subtree,
    )
    levels = tree.levels[:-1]
    for depth in range(max(map(len, subtrees))):
        level_fields = zip(
            *(subtree[depth] for subtree in subtrees if depth < len(subtree))
        )
        node_nos, totals, *splits = (
            np.concatenate(fields, axis=-1) for fields in level_fields
        )
        levels.append(Level(node_nos, totals, Splits(*splits)))
    return GrownTree(tree.tree_no, levels)

"""Distributed growth of a single boosting tree.

Each level takes one pass: every task aggregates its partition of the sample by node and bin, and
emits only those histograms. Once every open node is small, job overhead would dominate further
passes. The rows are then shuffled by node, and each node's subtree is grown within one task, as in
Panda et al., "PLANET: Massively Parallel Learning of Tree Ensembles with MapReduce", VLDB 2009.
Both strategies produce the same tree.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark import RDD

from tabgrove.models.draws import LEVEL_DRAW, NODE_DRAW, TREE_DRAW, SlotDraw
from tabgrove.models.histograms import (
    GRADIENT,
    HESSIAN,
    ROWS,
    HistogramLayout,
    SplitRules,
    by_nodes,
    contenders,
    histogram_of,
    in_pieces,
    merge,
    route_rows,
    compute_boundary_sums,
    select_best_splits,
)

# Partial histograms are collected to the driver only if their worst-case total cell count is within
# this limit. Otherwise they are shuffled in chunks, then merged and searched on the executors. The
# limit is low because a fit makes up to a thousand passes.
MAX_COLLECTED_CELLS = 40_000

# Target maximum number of cells merged per task when histograms are partitioned by node.
_MERGED_CELLS = 500_000

# A histogram chunk covers one node, one feature and at most this many bins, regardless of cardinality.
PIECE_BINS = 100_000

# Maximum number of rows in a subtree grown within a single task (a few megabytes).
MAX_SUBTREE_ROWS = 100_000

# Target rows per task across all its subtrees, and the fixed overhead per subtree, expressed in rows.
_TASK_ROWS = 200_000
_SUBTREE_OVERHEAD_ROWS = 10_000

# The shuffle costs as much as two passes, so it only pays off when more than two levels remain.
_MIN_SUBTREE_LEVELS = 3


class TreePlan(NamedTuple):
    """Parameters for growing one tree. `column_shares` are the sampling fractions per tree, level and node."""

    layout: HistogramLayout
    rules: SplitRules
    width: int
    max_depth: int
    rate: float
    column_shares: tuple[float, float, float]
    seed: tuple[int, ...]


@dataclass
class GrownNode:
    """A node that splits on a bin index. `rows` is its sampled row count. A leaf has no `feature`."""

    node_no: int
    value: float = 0.0
    rows: int = 0
    feature: int | None = None
    bin_no: int | None = None
    missing_left: bool = False


def grow_tree(plan: TreePlan, sample_rdd: RDD) -> list[GrownNode]:
    """Grow a tree from an RDD of sampled blocks and return its nodes sorted by node number."""
    tree = _TreeBuilder(plan, GrownNode(1))
    num_partitions = sample_rdd.getNumPartitions()
    while tree.open_nodes:
        fits_in_task = all(node.rows <= MAX_SUBTREE_ROWS for node in tree.open_nodes)
        if (
            tree.depth > 0
            and fits_in_task
            and plan.max_depth - tree.depth >= _MIN_SUBTREE_LEVELS
        ):
            return _grow_subtrees(tree, sample_rdd)
        tree.split_level(_find_level_splits(tree, sample_rdd, num_partitions))
    return tree.nodes


def map_node_groups[T](
    chunks_rdd: RDD, sizes: Sequence[float], func: Callable[[int, list], T]
) -> list[T]:
    """Group chunks by node and return `func(node, chunks)` for each non-empty group, in node order.

    Task startup takes longer than growing a small subtree, so nodes are packed into a few
    partitions, balanced by their row counts in `sizes`.
    """
    target_partitions = max(
        chunks_rdd.context.defaultParallelism, ceil(sum(sizes) / _TASK_ROWS)
    )
    loads = np.zeros(min(target_partitions, len(sizes)))
    partition_by_node = {}
    for node in np.argsort(sizes)[::-1].tolist():
        partition_by_node[node] = int(loads.argmin())
        loads[partition_by_node[node]] += sizes[node] + _SUBTREE_OVERHEAD_ROWS

    def process_partition(
        records: Iterable[tuple[int, object]],
    ) -> Iterator[tuple[int, T]]:
        chunks_by_node = defaultdict(list)
        for node, chunk in records:
            chunks_by_node[node].append(chunk)
        for node in list(chunks_by_node):
            yield node, func(node, chunks_by_node.pop(node))

    results = (
        chunks_rdd.partitionBy(len(loads), partition_by_node.get)
        .mapPartitions(process_partition)
        .collectAsMap()
    )
    return [results[node] for node in sorted(results)]


def build_routing_table(nodes: list[GrownNode], layout: HistogramLayout) -> np.ndarray:
    """Convert nodes sorted by node number into the routing table for `histograms.route_rows`."""
    index_by_node_no = {node.node_no: index for index, node in enumerate(nodes)}

    def build_entry(node: GrownNode) -> tuple[int, int, int, int]:
        if node.feature is None:
            # The bin range [1, 0] is empty, so rows stay at the leaf.
            return 0, 1, 0, index_by_node_no[node.node_no]
        low, high = node.bin_no, node.bin_no
        if not layout.is_categorical[node.feature]:
            low = node.bin_no + 1
            high = layout.sizes[node.feature] - node.missing_left
        return node.feature, low, high, index_by_node_no[2 * node.node_no]

    return np.array(list(map(build_entry, nodes))).T.copy()


class _TreeBuilder:
    """Builds a tree or subtree level by level. The open nodes are its deepest level and come last in `nodes`."""

    def __init__(self, plan: TreePlan, root: GrownNode):
        self.plan = plan
        self.nodes = [root]
        self.open_nodes = [root]
        self.depth = root.node_no.bit_length() - 1
        all_slots = SlotDraw.among(np.arange(plan.width), plan.width)
        self.tree_draw = all_slots.narrowed(
            plan.column_shares[0], (*plan.seed, TREE_DRAW)
        )

    def locator(self) -> Callable[[dict], np.ndarray]:
        """Return a function mapping each row to its open node's index, or a negative value if it has none.

        Rows are routed from the root, which is faster than re-caching the sample with each level's positions.
        """
        routing = build_routing_table(self.nodes, self.plan.layout)
        steps = self.depth
        first_open = len(self.nodes) - len(self.open_nodes)
        return lambda sample: route_rows(routing, steps, sample["bins"]) - first_open

    def level_work(self) -> tuple[Callable, Callable]:
        """Return the functions that build the open nodes' histogram and search it for splits."""
        layout, (_, level_fraction, node_fraction) = (
            self.plan.layout,
            self.plan.column_shares,
        )
        level_draw = self.tree_draw.narrowed(
            level_fraction, (*self.plan.seed, LEVEL_DRAW), self.depth
        )
        slots = np.flatnonzero(level_draw.is_drawn)
        node_nos = np.array([[node.node_no] for node in self.open_nodes])
        allowed = np.atleast_2d(
            level_draw.narrowed(
                node_fraction, (*self.plan.seed, NODE_DRAW), node_nos
            ).is_drawn
        )
        # Even if no slot is sampled, one feature's histogram is needed to compute the root's value.
        features = np.unique(
            np.searchsorted(layout.first_slots, slots, "right") - 1
        ).tolist() or [0]
        return (
            partial(histogram_of, features=features, layout=layout),
            partial(contenders, layout=layout, rules=self.plan.rules, allowed=allowed),
        )

    def split_level(self, candidates: list[np.ndarray]) -> None:
        """Split each open node whose best gain exceeds the tolerance, then advance to the next level."""
        rules, children = self.plan.rules, []
        for split in (
            select_best_splits(np.concatenate(candidates), rules) if candidates else ()
        ):
            node = self.open_nodes[split["node"]]
            node.value, node.rows = self._value_and_rows(split["total"])
            if split["gain"] > rules.tie_tolerance:
                node.feature, node.bin_no, node.missing_left = split[
                    ["feature", "bin", "missing_left"]
                ].item()
                for side, sums in enumerate(
                    (split["left"], split["total"] - split["left"])
                ):
                    children.append(
                        GrownNode(2 * node.node_no + side, *self._value_and_rows(sums))
                    )
        self.nodes += children
        self.depth += 1
        self.open_nodes = children if self.depth < self.plan.max_depth else []

    def _value_and_rows(self, sums: np.ndarray) -> tuple[float, int]:
        rules = self.plan.rules
        regularized_hessian = max(
            sums[HESSIAN] * rules.unit + rules.leaf_penalty, rules.unit
        )
        return float(
            0.0 - self.plan.rate * sums[GRADIENT] * rules.unit / regularized_hessian
        ), int(sums[ROWS])


def _find_level_splits(
    tree: _TreeBuilder, sample_rdd: RDD, num_partitions: int
) -> list[np.ndarray]:
    """Find the best candidate splits for every non-empty open node in one pass over the sample."""
    layout, locate_rows, (build_histogram, find_splits) = (
        tree.plan.layout,
        tree.locator(),
        tree.level_work(),
    )

    def aggregate_partition(blocks: Iterable[dict]) -> Iterator[np.ndarray]:
        total = np.empty((4, 0), np.int64)
        for block in blocks:
            total = merge(total, build_histogram(block, locate_rows(block)))
        if total.size:
            yield total

    partial_histograms = sample_rdd.mapPartitions(aggregate_partition)
    node_count = len(tree.open_nodes)
    max_cells = num_partitions * node_count * int(layout.starts[-1])
    if max_cells <= MAX_COLLECTED_CELLS:
        collected = partial_histograms.collect()
        return [find_splits(merge(*collected))] if collected else []
    if layout.starts[-1] <= PIECE_BINS:
        n_chunks = min(ceil(max_cells / _MERGED_CELLS), node_count)
        chunks = partial_histograms.flatMap(
            partial(by_nodes, layout=layout, nodes_each=ceil(node_count / n_chunks))
        )
        return (
            chunks.reduceByKey(merge, n_chunks, int)
            .map(lambda kv: find_splits(kv[1]))
            .collect()
        )
    chunks = partial_histograms.flatMap(
        partial(in_pieces, layout=layout, piece_bins=PIECE_BINS)
    )
    range_counts = layout.sizes // PIECE_BINS + 1
    merged = chunks.reduceByKey(
        merge, min(num_partitions, node_count * int(range_counts.sum()))
    )
    boundary_sums = {}
    if range_counts.max() > 1:
        # Collect only three sums per chunk; the split search below reuses the same shuffle files.
        boundary_sums = compute_boundary_sums(
            merged.mapValues(lambda chunk: chunk[1:].sum(axis=1)).collectAsMap()
        )
    candidates = merged.map(
        lambda kv: (kv[0], find_splits(kv[1], around=boundary_sums.get(kv[0])))
    )
    return [splits for _, splits in sorted(candidates.collect())]


def _grow_subtrees(tree: _TreeBuilder, sample_rdd: RDD) -> list[GrownNode]:
    """Shuffle rows by open node and grow each remaining subtree within a single task."""
    plan = tree.plan
    roots = tree.open_nodes
    locate_rows = tree.locator()

    def split_by_node(block: dict) -> Iterator[tuple[int, dict]]:
        positions = locate_rows(block)
        order = np.argsort(positions, kind="stable")
        bounds = np.searchsorted(positions.take(order), np.arange(len(roots) + 1))
        for position, rows in enumerate(np.split(order, bounds)[1:-1]):
            if len(rows):
                yield position, {
                    name: values.take(rows, axis=1) for name, values in block.items()
                }

    def grow_subtree(position: int, chunks: list[dict]) -> list[GrownNode]:
        rows = {
            name: np.concatenate([chunk[name] for chunk in chunks], axis=1)
            for name in chunks[0]
        }
        subtree = _TreeBuilder(plan, roots[position])
        node_indices = np.zeros(rows["bins"].shape[1], np.intp)
        while subtree.open_nodes:
            build_histogram, find_splits = subtree.level_work()
            first_open = len(subtree.nodes) - len(subtree.open_nodes)
            subtree.split_level(
                [find_splits(merge(build_histogram(rows, node_indices - first_open)))]
            )
            node_indices = route_rows(
                build_routing_table(subtree.nodes, plan.layout),
                1,
                rows["bins"],
                node_indices,
            )
        return subtree.nodes

    subtrees = map_node_groups(
        sample_rdd.flatMap(split_by_node), [root.rows for root in roots], grow_subtree
    )
    upper_nodes = tree.nodes[: -len(roots)]
    return sorted(
        [*upper_nodes, *(node for nodes in subtrees for node in nodes)],
        key=lambda node: node.node_no,
    )

"""Vectorized traversal of a node table's trees for a batch of rows, run inside a task.

A 10,000-node model would be far too large to compile as a SQL expression. Instead, each distinct split
condition is evaluated once per batch, and all rows descend a tree one level at a time. A condition on
a vector slot reads only that slot's stored entries, so vectors are never densified.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabgrove.models.nodes import Node
from tabgrove.models.slots import SparseInput
from tabgrove.roles import UNKNOWN, ColumnRoles

# Each group of permuted features uses one bit of a 64-bit mask.
MAX_PERMUTED_GROUPS = 62

_MAX_CACHED_OUTCOMES = 4096
_UNTESTED_CATEGORY = -1
_NULL_CATEGORY = -2


class SplitCondition(NamedTuple):
    """The condition a node uses to route a row. `category_code` is None for a continuous feature."""

    feature: str
    category_code: int | None
    fill_value: float
    threshold: float
    missing: float | None
    missing_left: bool

    def sends_right(self, values: np.ndarray) -> np.ndarray:
        if self.category_code is None:
            x = np.where(np.isnan(values), self.fill_value, values)
        else:
            x = values == self.category_code
        goes_right = x > self.threshold
        if self.missing is None:
            return goes_right
        return (
            goes_right & (x != self.missing)
            if self.missing_left
            else goes_right | (x == self.missing)
        )


class Tree(NamedTuple):
    """The reachable nodes of a tree, root first. Where traversal stops, a node's child index points to itself."""

    tree_no: int
    depth: int
    node_nos: np.ndarray
    values: np.ndarray
    questions: list[SplitCondition]
    question_of: np.ndarray
    children: np.ndarray


class ModelInputs(NamedTuple):
    """A model's input columns, with the categories it splits on for each categorical column."""

    categories: Mapping[str, list[str]]
    continuous: Sequence[str]

    def of(self, batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
        """Convert a batch to numeric arrays, mapping categories to codes and numeric nulls to NaN."""
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False) for name in self.continuous
        }
        for name, split_categories in self.categories.items():
            values = batch[name].fill_null(UNKNOWN)
            codes = pc.index_in(values, pa.array(split_categories, values.type))
            columns[name] = codes.fill_null(_UNTESTED_CATEGORY).to_numpy()
        return columns


def compile_trees(
    nodes: Iterable[Node], roles: ColumnRoles, missing: float | None
) -> tuple[ModelInputs, list[Tree]]:
    """Compile a node table into its model inputs and ordered trees. Trees without a root are skipped."""
    codes_by_feature = {name: {} for name in roles.categorical}
    continuous = set(roles.continuous)
    interned_conditions = {}

    def get_condition(node: Node) -> SplitCondition | None:
        if node.feature in codes_by_feature:
            category_codes = codes_by_feature[node.feature]
            has_category = node.category is not None
            code = (
                category_codes.setdefault(node.category, len(category_codes))
                if has_category
                else _NULL_CATEGORY
            )
        elif node.feature in continuous:
            code = None
        else:
            return None
        condition = SplitCondition(
            node.feature,
            code,
            node.fill_value,
            node.threshold,
            missing,
            node.missing_left,
        )
        return interned_conditions.setdefault(condition, condition)

    nodes_by_tree = defaultdict(dict)
    for node in nodes:
        nodes_by_tree[node.tree_no][node.node_no] = node
    trees = []
    for tree_no, nodes_by_no in sorted(nodes_by_tree.items()):
        if 1 not in nodes_by_no:
            continue
        reachable, conditions, condition_indices, children = (
            [nodes_by_no[1]],
            {},
            [],
            [],
        )
        for index, node in enumerate(reachable):
            condition = get_condition(node)
            condition_indices.append(
                conditions.setdefault(condition, len(conditions)) if condition else 0
            )
            for child_no in (2 * node.node_no, 2 * node.node_no + 1):
                has_child = condition is not None and child_no in nodes_by_no
                children.append(len(reachable) if has_child else index)
                if has_child:
                    reachable.append(nodes_by_no[child_no])
        trees.append(
            Tree(
                tree_no,
                depth=reachable[-1].node_no.bit_length() - 1,
                node_nos=np.array([node.node_no for node in reachable]),
                values=np.array([node.node_value for node in reachable]),
                questions=list(conditions),
                question_of=np.array(condition_indices),
                children=np.array(children),
            )
        )
    return (
        ModelInputs(
            {name: list(codes) for name, codes in codes_by_feature.items()},
            roles.continuous,
        ),
        trees,
    )


def traverse_trees(
    trees: Iterable[Tree],
    columns: Mapping[str, np.ndarray | SparseInput],
    row_count: int,
) -> Iterator[tuple[Tree, np.ndarray]]:
    """Yield each tree with the index of the node where each row's traversal ends."""
    evaluate = _outcomes(columns, row_count)
    rows = np.arange(row_count)
    for tree in trees:
        node_indices = np.zeros(row_count, np.intp)
        if tree.depth:
            outcomes = np.concatenate(
                [evaluate(condition) for condition in tree.questions]
            )
            offsets = tree.question_of * row_count
            for _ in range(tree.depth):
                node_indices = tree.children.take(
                    2 * node_indices + outcomes.take(offsets.take(node_indices) + rows)
                )
        yield tree, node_indices


def compute_permutation_deltas(
    trees: Iterable[Tree],
    original: Mapping[str, np.ndarray | SparseInput],
    permuted: Mapping[str, np.ndarray | SparseInput],
    groups: Sequence[Collection[str]],
    row_count: int,
) -> np.ndarray:
    """Return, per feature group, the change in each row's summed leaf values when that group is `permuted`.

    Supports up to `MAX_PERMUTED_GROUPS` groups. Each row traverses each tree once, and an alternate
    path is forked only at the first node where a group's permuted value changes the branch taken.
    """
    mask_by_feature = defaultdict(int)
    deltas = np.zeros(len(groups) * row_count)
    for group_index, names in enumerate(groups):
        for name in names:
            mask_by_feature[name] |= 1 << group_index
    evaluate_original = _outcomes(original, row_count)
    evaluate_permuted = _outcomes(permuted, row_count)
    rows = np.arange(row_count)

    @lru_cache(_MAX_CACHED_OUTCOMES)
    def encode_outcomes(condition: SplitCondition) -> np.ndarray:
        """Return per-row flags: bit 0 is the original outcome, and bit 1 is set if the permuted outcome differs."""
        return evaluate_original(condition) + np.uint8(2) * (
            evaluate_original(condition) != evaluate_permuted(condition)
        )

    for tree in trees:
        condition_masks = np.array(
            [mask_by_feature[condition.feature] for condition in tree.questions],
            np.int64,
        )
        if not tree.depth or not condition_masks.any():
            continue
        outcomes = np.concatenate(
            [encode_outcomes(condition) for condition in tree.questions]
        )
        offsets = tree.question_of * row_count
        node_masks = condition_masks[tree.question_of]
        node_indices = np.zeros(row_count, np.intp)
        forked_masks = np.zeros(row_count, np.int64)
        fork_rows = fork_bits = fork_nodes = np.empty(0, np.int64)
        for _ in range(tree.depth):
            flags = outcomes.take(offsets.take(fork_nodes) + fork_rows)
            goes_right = (
                flags ^ (flags >> 1 & ((node_masks.take(fork_nodes) & fork_bits) != 0))
            ) & 1
            forks = [
                (fork_rows, fork_bits, tree.children.take(2 * fork_nodes + goes_right))
            ]
            flags = outcomes.take(offsets.take(node_indices) + rows)
            child_offsets = 2 * node_indices + (flags & 1)
            diverging_rows = np.flatnonzero(flags > 1)
            bits = node_masks.take(
                node_indices.take(diverging_rows)
            ) & ~forked_masks.take(diverging_rows)
            forked_masks[diverging_rows] |= bits
            while len(remaining := np.flatnonzero(bits != 0)):
                diverging_rows = diverging_rows.take(remaining)
                bits = bits.take(remaining)
                forks.append(
                    (
                        diverging_rows,
                        bits & -bits,
                        tree.children.take(child_offsets.take(diverging_rows) ^ 1),
                    )
                )
                bits = bits & bits - 1
            node_indices = tree.children.take(child_offsets)
            fork_rows, fork_bits, fork_nodes = map(np.concatenate, zip(*forks))
        delta_indices = (
            np.bitwise_count(fork_bits - 1).astype(np.intp) * row_count + fork_rows
        )
        deltas[delta_indices] += tree.values.take(fork_nodes) - tree.values.take(
            node_indices.take(fork_rows)
        )
    return deltas.reshape(len(groups), row_count)


def _outcomes(
    columns: Mapping[str, np.ndarray | SparseInput], row_count: int
) -> Callable[[SplitCondition], np.ndarray]:
    @lru_cache(_MAX_CACHED_OUTCOMES)
    def evaluate(condition: SplitCondition) -> np.ndarray:
        values = columns[condition.feature]
        if isinstance(values, np.ndarray):
            return condition.sends_right(values)
        row_indices, stored_values = values
        outcomes = condition.sends_right(np.zeros(1)).repeat(row_count)
        outcomes[row_indices] = condition.sends_right(stored_values)
        return outcomes

    return evaluate

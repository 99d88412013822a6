"""Test score deltas for permuted features against a full traversal of every tree."""

import numpy as np

from tabgrove.models.nodes import Node
from tabgrove.models.walk import (
    compile_trees,
    compute_permutation_deltas,
    traverse_trees,
)
from tabgrove.roles import ColumnRoles


def test_permutation_deltas_match_full_traversal():
    rng = np.random.default_rng(0)
    names = tuple("abcde")
    n_rows = 500
    nodes = [
        (
            Node(
                tree_no,
                node_no,
                str(rng.choice(names)),
                None,
                0.5,
                rng.random(),
                bool(node_no % 3),
                node_value=rng.normal(),
            )
            if node_no < 32 and node_no % 7
            else Node(tree_no, node_no, node_value=rng.normal())
        )
        for tree_no in range(1, 6)
        for node_no in range(1, 64)
    ]
    _, trees = compile_trees(
        [*nodes, Node(6, 1, node_value=1.0)], ColumnRoles(continuous=names), 0.0
    )
    original, permuted = (
        {name: rng.choice([0.0, np.nan, *rng.random(9)], n_rows) for name in names}
        for _ in range(2)
    )
    groups = [{"a"}, {"b", "c"}, {"c", "d", "a"}, set(), {"e"}]

    def sum_leaves(columns):
        return sum(
            tree.values[leaf_indices]
            for tree, leaf_indices in traverse_trees(trees, columns, n_rows)
        )

    expected = [
        sum_leaves(original | {name: permuted[name] for name in group})
        - sum_leaves(original)
        for group in groups
    ]
    assert np.allclose(
        compute_permutation_deltas(trees, original, permuted, groups, n_rows),
        expected,
        rtol=0,
        atol=1e-12,
    )
    assert np.count_nonzero(expected) > 1_000

"""Brute-force reference implementations of the tree algorithms, operating on lists of rows."""

import math
from collections import Counter
from fractions import Fraction
from statistics import fmean

import numpy as np

from tabgrove.census import CENSUS_ROLES

RATE, SPLIT_PENALTY = 0.3, 0.5


def label_of(row: dict) -> int:
    return int(row["income"] != "<=50K")


def sigmoid(margin: float) -> float:
    return 1 / (1 + math.exp(-margin))


def mean_log_loss(labels, margins) -> float:
    return fmean(
        -math.log(max(sigmoid(m) if y else 1 - sigmoid(m), 1e-15))
        for y, m in zip(labels, margins)
    )


def filled(rows: list[dict]) -> list[dict]:
    """Impute null categorical values with `unknown` and null continuous values with the column mean."""
    means = {
        name: fmean([r[name] for r in rows if r[name] is not None] or [0])
        for name in CENSUS_ROLES.continuous
    }
    fill_values = dict.fromkeys(CENSUS_ROLES.categorical, "unknown") | means
    return [
        row | {name: value for name, value in fill_values.items() if row[name] is None}
        for row in rows
    ]


def node_value(indices, gradients, hessians) -> float:
    return (
        -RATE
        * math.fsum(gradients[i] for i in indices)
        / (math.fsum(hessians[i] for i in indices) + 1)
    )


def find_best_split(rows, indices, gradients, hessians, features, relative_ties=False):
    """Return the best split as (feature, category, threshold, missing_left, right child's row indices), or None."""
    indices = np.array(sorted(indices))
    g = np.take(gradients, indices)
    h = np.take(hessians, indices)

    def score(mask):
        return g[mask].sum() ** 2 / (h[mask].sum() + 1)

    candidates = []
    for name in features:
        values = np.array(
            [rows[i][name] for i in indices],
            object if name in CENSUS_ROLES.categorical else float,
        )
        if name in CENSUS_ROLES.categorical:
            rules = [
                (value, None, None, values == value) for value in sorted(set(values))
            ]
        else:
            rules = [
                (
                    None,
                    float(value),
                    missing_left,
                    np.where(values == 0, not missing_left, values > value),
                )
                for value in sorted(set(values) - {0})
                for missing_left in (True, False)
            ]
        for *rule, right_mask in rules:
            if h[right_mask].sum() >= 1 and h[~right_mask].sum() >= 1:
                gain = (
                    score(right_mask) + score(~right_mask) - score(slice(None))
                ) / 2 - SPLIT_PENALTY
                candidates.append((gain, name, *rule, right_mask))
    max_gain = max((candidate[0] for candidate in candidates), default=0)
    if max_gain <= 1e-9:
        return None
    tolerance = 1e-9 * (max_gain if relative_ties else 1)
    _, *split, right_mask = next(
        candidate for candidate in candidates if candidate[0] >= max_gain - tolerance
    )
    return (*split, set(indices[right_mask].tolist()))


def fit_first_tree(rows: list[dict]) -> list[tuple]:
    rows = filled(rows)
    gradients = [0.5 - label_of(row) for row in rows]
    hessians = [0.25] * len(rows)
    nodes, queue = [], [(1, set(range(len(rows))))]
    for node_no, indices in queue:
        split = (
            find_best_split(rows, indices, gradients, hessians, CENSUS_ROLES.features)
            if node_no < 1024
            else None
        )
        rule = split[:4] if split else (None,) * 4
        nodes.append(
            (node_no, len(indices), node_value(indices, gradients, hessians), *rule)
        )
        if split:
            queue += [(2 * node_no, indices - split[-1]), (2 * node_no + 1, split[-1])]
    return nodes


def fit_stumps(rows: list[dict], rounds: int) -> list[tuple]:
    rows, all_indices = filled(rows), set(range(len(rows)))
    labels = [label_of(row) for row in rows]
    margins = [0.0] * len(rows)
    history = []
    for round_no in range(1, rounds + 1):
        gradients = [sigmoid(m) - y for m, y in zip(margins, labels)]
        hessians = [sigmoid(m) * (1 - sigmoid(m)) for m in margins]
        split = find_best_split(
            rows,
            all_indices,
            gradients,
            hessians,
            CENSUS_ROLES.continuous,
            relative_ties=True,
        )
        for leaf_indices in (
            (all_indices - split[-1], split[-1]) if split else (all_indices,)
        ):
            value = node_value(leaf_indices, gradients, hessians)
            for i in leaf_indices:
                margins[i] += value
        rule = (split[0], *split[2:4]) if split else (None,) * 3
        history.append((round_no, *rule, mean_log_loss(labels, margins)))
    return history


def group_nodes_by_tree(nodes: list[dict]) -> dict[int, dict[int, dict]]:
    """Index nodes by tree number and node number, skipping trees without a root."""
    tree_nos = sorted(node["tree_no"] for node in nodes if node["node_no"] == 1)
    return {
        tree_no: {node["node_no"]: node for node in nodes if node["tree_no"] == tree_no}
        for tree_no in tree_nos
    }


def find_terminal_node(row: dict, tree: dict[int, dict], zero_is_missing: bool) -> dict:
    node = tree[1]
    while node["feature"] in CENSUS_ROLES.features:
        value = row[node["feature"]]
        if node["feature"] in CENSUS_ROLES.categorical:
            x = float(("unknown" if value is None else value) == node["category"])
        else:
            x = node["fill_value"] if value is None else value
        go_left = (
            node["missing_left"]
            if zero_is_missing and x == 0
            else x <= node["threshold"]
        )
        if (child_no := 2 * node["node_no"] + (not go_left)) not in tree:
            break
        node = tree[child_no]
    return node


def margin(row: dict, trees: dict) -> float:
    return sum(
        find_terminal_node(row, tree, zero_is_missing=True)["node_value"]
        for tree in trees.values()
    )


def refit_leaves(rows: list[dict], nodes: list[dict]) -> list[tuple]:
    margins, leaves = [0.0] * len(rows), []
    for tree_no, tree in group_nodes_by_tree(nodes).items():
        gradients = [sigmoid(m) - label_of(row) for m, row in zip(margins, rows)]
        hessians = [sigmoid(m) * (1 - sigmoid(m)) for m in margins]
        leaf_nos = [
            find_terminal_node(row, tree, zero_is_missing=True)["node_no"]
            for row in rows
        ]
        for node_no in set(leaf_nos):
            indices = [i for i, leaf_no in enumerate(leaf_nos) if leaf_no == node_no]
            value = node_value(indices, gradients, hessians)
            leaves.append((tree_no, node_no, len(indices), value))
            for i in indices:
                margins[i] += value
    return leaves


def fit_gini_tree(
    matrix: np.ndarray, labels: np.ndarray, max_depth: int, get_candidate_slots
) -> list[tuple]:
    """Fit a Gini decision tree and return (node_no, feature slot, threshold, class 1 fraction) for each node.

    Each node only considers splits on the feature slots returned by `get_candidate_slots(node_no)`.
    """

    def impurity(indices: np.ndarray) -> Fraction:
        n_positive = int(labels[indices].sum())
        return Fraction(2 * n_positive * (len(indices) - n_positive), len(indices))

    nodes, queue = [], [(1, np.arange(len(labels)))]
    for node_no, indices in queue:
        candidates = [
            (
                slot,
                threshold,
                indices[matrix[indices, slot] <= threshold],
                indices[matrix[indices, slot] > threshold],
            )
            for slot in (
                sorted(get_candidate_slots(node_no)) if node_no < 2 ** max_depth else ()
            )
            for threshold in sorted(set(matrix[indices, slot]))[:-1]
        ]
        best = min(
            candidates,
            key=lambda split: impurity(split[2]) + impurity(split[3]),
            default=None,
        )
        if best and impurity(best[2]) + impurity(best[3]) < impurity(indices):
            nodes.append(
                (node_no, int(best[0]), float(best[1]), float(labels[indices].mean()))
            )
            queue += [(2 * node_no, best[2]), (2 * node_no + 1, best[3])]
        else:
            nodes.append((node_no, None, None, float(labels[indices].mean())))
    return nodes


def partial_dependence(rows: list[dict], predict_p1) -> list[tuple]:
    """Return (feature, category, numeric value, count, mean p1) tuples by rescoring all rows for each feature value."""
    results = []
    for name in CENSUS_ROLES.features:
        is_categorical = name in CENSUS_ROLES.categorical
        counts = Counter(
            "unknown" if is_categorical and row[name] is None else row[name]
            for row in rows
        )
        for value in counts.keys() - {None}:
            mean = fmean(predict_p1(row | {name: value}) for row in rows)
            results.append(
                (
                    name,
                    *((value, None) if is_categorical else (None, value)),
                    counts[value],
                    mean,
                )
            )
    return results

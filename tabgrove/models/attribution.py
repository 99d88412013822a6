"""Feature attribution for boosted trees: each feature's contribution to each row's margin.

Each edge on a decision path changes the tree's prediction by the child's value minus the parent's,
and that change is attributed to the parent's split feature. A path's contributions depend only on
its leaf, so they are accumulated once per node and then looked up for each row. Models trained on
vectors may split on too many slots for that, so each row gets only the slots on its decision paths.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabgrove.functions.values import column
from tabgrove.models.slots import slot_of
from tabgrove.models.trees import BoosterModel
from tabgrove.models.walk import Tree, traverse_trees

# Tolerance for treating contributions as tied or as zero.
PART_TOLERANCE = 1e-9

# Maximum number of decision path steps that a task holds in memory at a time.
MAX_STEPS = 2**20


def explain_margins(
    model: BoosterModel, rows: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, `base`, `<feature>_part` for each feature, `margin` and `top_feature`.

    `base` is the sum of the root values, and `base` plus the contributions equals `margin`; without
    trees, all are 0. `top_feature` has the largest absolute contribution, with ties broken by feature
    order, and is null if no feature contributed. Rows are processed independently, so `rows` may be
    a streaming DataFrame.
    """
    inputs = model.inputs
    trees = model.trees
    features = model.roles.features
    contribution_cols = [f"{name}_part" for name in features]
    field_names = [*contribution_cols, "margin"]

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in field_names]))
    def compute_contributions(batch: pa.Array) -> pa.Array:
        contributions = np.zeros((len(batch), len(features)))
        margin = np.zeros(len(batch))
        for tree, leaf_indices in traverse_trees(
            trees, inputs.of(pa.record_batch(batch)), len(batch)
        ):
            contributions += _path_contributions(tree, features).take(
                leaf_indices, axis=0
            )
            margin += tree.values.take(leaf_indices)
        return pa.StructArray.from_arrays([*contributions.T, margin], field_names)

    passthrough_cols = [column(name) for name in keep]
    explained = rows.select(
        *passthrough_cols,
        compute_contributions(F.struct(*model.input_columns())).alias("_explained"),
    )
    explained = explained.select(*passthrough_cols, _base_value(trees), "_explained.*")
    return explained.withColumn(
        "top_feature", _top_feature(features, contribution_cols)
    )


def explain_slots(
    model: BoosterModel, rows: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `keep` columns, `base`, `parts` and `margin` for a model trained on vectors.

    `parts` maps each slot on a row's decision paths to its contribution to the margin, relative to
    `base`. Empty slots can contribute too. The cost scales with tree depth, not vector size.
    Rows are processed independently, so `rows` may be a streaming DataFrame.
    """
    if model.features_col is None:
        raise ValueError("This model reads columns, so explain_margins explains it.")
    inputs = model.inputs
    trees = model.trees
    parent_edges = list(map(_LastSteps.of, model.trees))
    chunk_size = max(MAX_STEPS // (1 + sum(tree.depth for tree in trees)), 1)

    def explain_chunk(batch: pa.RecordBatch) -> pa.Array:
        row_slot_keys = [np.empty(0, np.int64)]
        deltas = [np.empty(0)]
        margin = np.zeros(len(batch))
        for (tree, node_indices), edges in zip(
            traverse_trees(trees, inputs.of(batch), len(batch)), parent_edges
        ):
            margin += tree.values.take(node_indices)
            while len(active_rows := np.flatnonzero(node_indices)):
                row_slot_keys.append(
                    active_rows << 32 | edges.slots[node_indices[active_rows]]
                )
                deltas.append(edges.changes[node_indices[active_rows]])
                node_indices = edges.parents.take(node_indices)
        unique_keys, key_indices = np.unique(
            np.concatenate(row_slot_keys), return_inverse=True
        )
        offsets = np.searchsorted(unique_keys >> 32, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        contributions = pa.array(
            np.bincount(key_indices, np.concatenate(deltas)), pa.float64()
        )
        by_slot = pa.MapArray.from_arrays(
            offsets, unique_keys.astype(np.int32), contributions
        )
        return pa.StructArray.from_arrays([by_slot, margin], ["parts", "margin"])

    @F.arrow_udf("parts map<int, double>, margin double")
    def compute_contributions(vectors: pa.Array) -> pa.Array:
        batch = pa.record_batch(vectors)
        return pa.concat_arrays(
            [
                explain_chunk(batch.slice(start, chunk_size))
                for start in range(0, len(batch) or 1, chunk_size)
            ]
        )

    passthrough_cols = [column(name) for name in keep]
    explained = rows.select(
        *passthrough_cols,
        compute_contributions(F.struct(*model.input_columns())).alias("_explained"),
    )
    return explained.select(*passthrough_cols, _base_value(trees), "_explained.*")


class _LastSteps(NamedTuple):
    """The incoming edge of each tree node: its parent index, the parent's split slot and the change in value."""

    parents: np.ndarray
    slots: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(cls, tree: Tree) -> "_LastSteps":
        parents = np.searchsorted(tree.node_nos, tree.node_nos // 2)
        split_slots = np.array(
            [slot_of(split.feature) for split in tree.questions] or [0]
        )
        return cls(
            parents,
            split_slots[tree.question_of[parents]],
            tree.values - tree.values[parents],
        )


def _base_value(trees: Sequence[Tree]) -> Column:
    return F.lit(float(sum(tree.values[0] for tree in trees))).alias("base")


def _path_contributions(tree: Tree, features: Sequence[str]) -> np.ndarray:
    """Return each feature's cumulative contribution along the path from the root to each node."""
    contributions = np.zeros((len(tree.values), len(features)))
    split_features = np.array(
        [features.index(split.feature) for split in tree.questions]
    )
    for depth in range(1, tree.depth + 1):
        level = np.flatnonzero(tree.node_nos >> depth == 1)
        parents = np.searchsorted(tree.node_nos, tree.node_nos[level] // 2)
        contributions[level] = contributions[parents]
        contributions[level, split_features[tree.question_of[parents]]] += (
            tree.values[level] - tree.values[parents]
        )
    return contributions


def _top_feature(features: Sequence[str], contribution_cols: Sequence[str]) -> Column:
    magnitudes = [F.abs(column(name)) for name in contribution_cols]
    max_magnitude = F.array_max(F.array(*magnitudes))
    candidates = [
        F.when(magnitude >= max_magnitude - PART_TOLERANCE, name)
        for name, magnitude in zip(features, magnitudes)
    ]
    return F.when(max_magnitude > PART_TOLERANCE, F.coalesce(*candidates))

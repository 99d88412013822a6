"""Refit the leaf values of boosted trees on new data, keeping the splits fixed."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.functions import metrics
from tabgrove.models.blocks import Block, EvolvingBlocks, packed
from tabgrove.models.histograms import logistic
from tabgrove.models.settings import BoostingSettings
from tabgrove.models.sparse.table import TYPICAL_ENTRIES_PER_ROW
from tabgrove.models.trees import BoosterModel
from tabgrove.models.walk import Tree, traverse_trees
from tabgrove.roles import LABEL
from tabgrove.runtime import cached


class RefittedLeaf(NamedTuple):
    """The refitted value of a terminal node reached by `n_rows` rows."""

    tree_no: int
    node_no: int
    n_rows: int
    new_value: float


def refit_leaves(
    model: BoosterModel,
    labelled_df: DataFrame,
    settings: BoostingSettings = BoostingSettings(),
) -> list[RefittedLeaf]:
    """Recompute terminal node values using the `rate` and `leaf_penalty` of `settings`.

    Each tree's values depend on the preceding trees, so this makes one pass per tree over the
    deduplicated rows. A pass returns the row count, gradient sum and hessian sum for each node.
    The model may read columns or vectors; for vectors, only the slots used in splits are kept.
    """
    inputs = model.inputs
    feature_cols = labelled_df.select(*model.input_columns()).columns
    entries_per_row = F.lit(0) if model.features_col is None else F.array_size("values")

    def to_block(table: pa.Table) -> Block:
        counts = {name: table[name].to_numpy() for name in ("positives", "negatives")}
        return {"columns": inputs.of(table), "margin": np.zeros(len(table)), **counts}

    distinct_df = labelled_df.groupBy(*model.input_columns()).agg(
        *metrics.class_count_aggregates(F.col(LABEL))
    )
    leaves, values = [], None
    with cached(distinct_df):
        row_count, entry_count = distinct_df.agg(
            F.count("*"), F.sum(entries_per_row)
        ).first()
        if row_count == 0:
            return leaves
        effective_rows = max(row_count, (entry_count or 0) // TYPICAL_ENTRIES_PER_ROW)
        with (
            packed(
                distinct_df, effective_rows, feature_cols, to_block
            ) as initial_blocks,
            EvolvingBlocks(
                labelled_df.sparkSession, initial_blocks, effective_rows
            ) as blocks,
        ):
            for tree in model.trees:
                blocks.advance(
                    partial(_advance_to_next_tree, last_values=values, tree=tree)
                )
                row_counts, gradient, hessian = blocks.total(
                    partial(_node_sums, node_count=len(tree.values))
                )
                values = 0.0 - settings.rate * gradient / (
                    hessian + settings.leaf_penalty
                )
                leaves += [
                    RefittedLeaf(
                        tree.tree_no,
                        int(tree.node_nos[i]),
                        int(row_counts[i]),
                        float(values[i]),
                    )
                    for i in np.flatnonzero(row_counts)
                ]
    return leaves


def apply_refitted_leaves(
    model: BoosterModel, leaves: list[RefittedLeaf]
) -> BoosterModel:
    """Return a copy of the model with the refitted values, using 0 for nodes where no row ended."""
    values = {(leaf.tree_no, leaf.node_no): leaf.new_value for leaf in leaves}
    nodes = [
        n._replace(node_value=values.get((n.tree_no, n.node_no), 0.0))
        for n in model.nodes
    ]
    return BoosterModel(nodes, model.roles, model.missing, model.features_col)


def _advance_to_next_tree(
    block: Block, last_values: np.ndarray | None, tree: Tree
) -> Block:
    """Add the previous tree's refitted values to the margins, then traverse the next tree."""
    margin = block["margin"]
    if last_values is not None:
        margin = margin + last_values.take(block["ends"])
    [(_, leaf_indices)] = traverse_trees([tree], block["columns"], len(margin))
    return block | {"margin": margin, "ends": leaf_indices.astype(np.int32)}


def _node_sums(block: Block, node_count: int) -> np.ndarray:
    p = logistic(block["margin"])
    row_counts = block["positives"] + block["negatives"]
    row_stats = (
        row_counts,
        row_counts * p - block["positives"],
        row_counts * p * (1 - p),
    )
    return np.array(
        [np.bincount(block["ends"], weights, node_count) for weights in row_stats]
    )

"""Gradient boosting on sparse blocks, using the same rules as for column-based input."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.models.blocks import Block, EvolvingBlocks, cached_if
from tabgrove.models.draws import LEVEL_DRAW, NODE_DRAW, TREE_DRAW, RowSampler, SlotDraw
from tabgrove.models.histograms import (
    GRADIENT,
    HESSIAN,
    ROWS,
    SplitRules,
    gradient_sums,
    structure_score,
    total_log_loss,
)
from tabgrove.models.nodes import Node
from tabgrove.models.rounds import BoostingRound, compute_mean_losses
from tabgrove.models.settings import BoostingSettings
from tabgrove.models.sparse import growth
from tabgrove.models.sparse.binning import BinCodeLayout
from tabgrove.models.sparse.columns import SparseColumns
from tabgrove.models.sparse.table import (
    SparseTable,
    sparse_table,
    extract_vector_examples,
)
from tabgrove.models.trees import BoosterModel
from tabgrove.roles import LABEL


class SecondOrderCriterion(NamedTuple):
    """Split criterion based on each node's gradient sum, hessian sum and row count."""

    rules: SplitRules
    rate: float

    def fills_child(self, sums: np.ndarray) -> np.ndarray:
        return (sums[ROWS] > 0) & (
            sums[HESSIAN] * self.rules.unit >= self.rules.min_child_weight
        )

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left, right, parent = (
            structure_score(sums.T, self.rules) for sums in (left, right, left + right)
        )
        return (left + right - parent) / 2 - self.rules.split_penalty

    def value(self, sums: np.ndarray) -> np.ndarray:
        gradient = sums[GRADIENT] * self.rules.unit
        hessian = sums[HESSIAN] * self.rules.unit
        return 0.0 - self.rate * gradient / np.maximum(
            hessian + self.rules.leaf_penalty, self.rules.unit
        )


@contextmanager
def vector_training_set(
    labelled: DataFrame,
    features_col: str,
    settings: BoostingSettings,
    watched: Column | None = None,
    start_from: BoosterModel | None = None,
    label_col: str = LABEL,
) -> Iterator["VectorTrainingSet"]:
    """Bin and cache feature vectors for reuse across training runs that share `missing` and `max_bins`.

    Rows where `watched` is true are held out for validation. Margins are initialized from `start_from`
    if given, otherwise to 0. Rows where `watched` is null, or whose label is neither 0 nor 1, are dropped.
    """
    is_validation = F.lit(False) if watched is None else watched
    margin = start_from.summed_values() if start_from else F.lit(0.0)
    filtered_df = labelled.where(is_validation.isNotNull())
    examples = extract_vector_examples(
        filtered_df, label_col, features_col, watched=is_validation, margin=margin
    )
    with sparse_table(examples, settings.missing, settings.max_bins) as table:
        validation_rows = (
            0 if watched is None else table.blocks.map(_count_validation_rows).sum()
        )
        first_round = start_from.next_round if start_from else 1
        train_rows = table.row_count - validation_rows
        yield VectorTrainingSet(
            labelled.sparkSession,
            table,
            features_col,
            train_rows,
            validation_rows,
            first_round,
        )


@dataclass(frozen=True)
class VectorTrainingSet:
    """Binned feature vectors cached on the executors for boosting."""

    spark: SparkSession
    table: SparseTable
    features_col: str
    train_rows: int
    watch_rows: int
    first_round: int

    def boost(
        self, settings: BoostingSettings, measure_loss: bool = False
    ) -> Iterator[BoostingRound]:
        """Grow one tree per round, up to round `settings.rounds`. The caller may stop at any point."""
        table = self.table
        space = self.table.bins.space
        rules = settings.split_rules(self.train_rows)
        criterion = SecondOrderCriterion(rules, settings.rate)
        row_counts = (self.train_rows, self.watch_rows)
        config = growth.TreeGrowthConfig(
            space, criterion, settings.max_depth, 3, lambda sample, _: [sample["sums"]]
        )
        if min(settings.columns_per_level, settings.columns_per_node) < 1:
            config = config._replace(
                admits=partial(_node_slot_mask, space.width, settings)
            )
        should_cache = (
            self.train_rows * table.row_weight * settings.row_share
            > growth.MAX_SUBTREE_ROWS
        )
        with EvolvingBlocks(self.spark, table.blocks, table.size) as blocks:
            for round_no in range(self.first_round, settings.rounds + 1):
                sample = blocks.current.map(
                    partial(_sample, space, settings, rules.unit, round_no)
                )
                with cached_if(should_cache, sample):
                    [tree] = growth.grow_trees(
                        config, sample, [round_no], table.row_weight
                    )
                blocks.advance(partial(_update_margins, space, criterion, tree))
                losses = (
                    compute_mean_losses(blocks, _compute_block_losses, row_counts)
                    if measure_loss
                    else ()
                )
                yield BoostingRound(round_no, tree.coded_nodes(criterion), *losses)

    def nodes(self, rounds: Sequence[BoostingRound]) -> list[Node]:
        """Convert the trees in `rounds` to node table rows."""
        return growth.to_node_rows(
            [node for result in rounds for node in result.nodes], self.table.bins
        )

    def model(self, rounds: Sequence[BoostingRound]) -> BoosterModel:
        """Build a model from the trees in `rounds`."""
        return BoosterModel.of_slots(
            self.nodes(rounds), self.features_col, missing=self.table.bins.missing
        )


def _sample_tree_slots(
    width: int, settings: BoostingSettings, round_no: int, slots: np.ndarray
) -> SlotDraw:
    return SlotDraw.among(slots, width).narrowed(
        settings.columns_per_tree, (settings.seed, round_no, TREE_DRAW)
    )


def _node_slot_mask(
    width: int,
    settings: BoostingSettings,
    round_no: int,
    node_nos: np.ndarray,
    slots: np.ndarray,
) -> np.ndarray:
    seed = (settings.seed, round_no)
    depth = int(node_nos[0]).bit_length() - 1
    tree_sample = _sample_tree_slots(width, settings, round_no, slots)
    level_sample = tree_sample.narrowed(
        settings.columns_per_level, (*seed, LEVEL_DRAW), depth
    )
    return level_sample.narrowed(
        settings.columns_per_node, (*seed, NODE_DRAW), node_nos
    ).is_drawn


def _sample(
    space: BinCodeLayout,
    settings: BoostingSettings,
    unit: float,
    round_no: int,
    block: Block,
) -> Block:
    """Subsample a block's rows and slots for one round, and compute the gradient `sums` of each distinct row."""
    sampler = RowSampler(
        block["keys"], block["counts"] * ~block["watched"], settings.row_share
    )
    all_columns = SparseColumns.of_block(block)
    counts = sampler((settings.seed, round_no))
    is_sampled = counts > 0
    positives = counts * block["labels"]
    slots = all_columns.slots(space)
    rows, codes = all_columns.entries(
        space,
        slots[_sample_tree_slots(space.width, settings, round_no, slots).is_drawn],
    )
    entries = np.flatnonzero(is_sampled.take(rows))
    columns = SparseColumns.of_entries(
        (np.cumsum(is_sampled) - 1).take(rows.take(entries)), codes.take(entries)
    )
    sums = gradient_sums(
        block["margin"][is_sampled],
        positives[is_sampled],
        (counts - positives)[is_sampled],
        unit,
    )
    return columns._asdict() | {"sums": sums}


def _update_margins(
    space: BinCodeLayout,
    criterion: SecondOrderCriterion,
    tree: growth.GrownTree,
    block: Block,
) -> Block:
    predictions = tree.answers(
        SparseColumns.of_block(block), len(block["keys"]), space, criterion
    )
    return block | {"margin": block["margin"] + predictions}


def _count_validation_rows(block: Block) -> int:
    return int(block["counts"][block["watched"]].sum())


def _compute_block_losses(block: Block) -> np.ndarray:
    split_counts = (
        block["counts"] * mask for mask in (~block["watched"], block["watched"])
    )
    labels = block["labels"]
    return np.array(
        [
            total_log_loss(block["margin"], counts * labels, counts * ~labels)
            for counts in split_counts
        ]
    )

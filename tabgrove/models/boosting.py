"""Distributed training of second-order gradient-boosted trees with logistic loss.

Spark ML's `GBTClassifier` has no split penalty, no leaf regularization and no learned default
direction for missing values, so this module implements its own training algorithm:

1. A single aggregation reduces the rows to *patterns*, the distinct combinations of bins, with class
   counts. Duplicate rows therefore add no training cost.
2. Each round samples from those counts and computes gradients and hessians.
3. The round's tree is grown from histograms of that sample (see `growth`), and its leaf values
   are added to the margins.

`sparse.boosting` implements the same steps for sparse vectors, which may have thousands of slots.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.functions.values import column
from tabgrove.models import growth
from tabgrove.models.binning import Binning
from tabgrove.models.blocks import Block, EvolvingBlocks, cached_if, packed
from tabgrove.models.growth import GrownNode
from tabgrove.models.histograms import (
    HistogramLayout,
    draw_sample,
    route_rows,
    total_log_loss,
)
from tabgrove.models.nodes import CATEGORY_THRESHOLD, Node
from tabgrove.models.rounds import BoostingRound, compute_mean_losses
from tabgrove.models.settings import BoostingSettings
from tabgrove.models.sparse.boosting import vector_training_set
from tabgrove.models.trees import BoosterModel
from tabgrove.models.tuning import Learner
from tabgrove.operators.encoding import FEATURES_COL, FeatureEncoder, FeatureEncoding
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import cached

_COUNT_COLUMNS = ("positives", "negatives", "watch_positives", "watch_negatives")


class BoostedTrees(Learner):
    """Fits a `BoosterModel` to the columns in `roles` and the binary (0 or 1) label in `label_col`.

    The encoding is fitted on the training rows unless one is provided. Without `roles`, the estimator
    trains on the non-zero entries of the vectors in `features_col` and returns a `PipelineModel`
    that scores such vectors. Every setting is also exposed as a parameter of the same name.
    """

    settings_type = BoostingSettings

    def __init__(
        self,
        roles: ColumnRoles | None = None,
        settings: BoostingSettings = BoostingSettings(),
        encoding: FeatureEncoding | None = None,
        label_col: str = LABEL,
        features_col: str = FEATURES_COL,
    ):
        super().__init__(settings, label_col, features_col)
        self.roles = roles
        self.encoding = encoding

    def _fit(self, dataset: DataFrame) -> BoosterModel | PipelineModel:
        settings = self.settings
        label_col = self.getLabelCol()
        features_col = self.getFeaturesCol()
        if self.roles is None:
            with vector_training_set(
                dataset, features_col, settings, label_col=label_col
            ) as vectors:
                return PipelineModel([vectors.model(list(vectors.boost(settings)))])
        dataset = dataset.withColumn(LABEL, column(label_col))
        encoding = self.encoding or FeatureEncoder(self.roles).fit(dataset)
        with training_set(dataset, encoding, settings) as data:
            return data.model(list(data.boost(settings)))


@contextmanager
def training_set(
    labelled: DataFrame,
    encoding: FeatureEncoding,
    settings: BoostingSettings,
    watched: Column | None = None,
    start_from: BoosterModel | None = None,
) -> Iterator["TrainingSet"]:
    """Bin and cache a table for reuse across training runs that share `missing` and `max_bins`.

    Rows where `watched` is true form the validation set: they are evaluated but not trained on.
    Margins are initialized from `start_from`, or to 0. Rows whose label is neither 0 nor 1 are ignored.
    """
    binning = Binning.learn(labelled, encoding, settings.missing, settings.max_bins)
    bin_columns = binning.columns
    bin_dtype = np.min_scalar_type(max(binning.sizes.values()))
    watched = F.lit(False) if watched is None else watched
    count_conditions = [
        (F.col(LABEL) == label) & in_subset
        for in_subset in (~watched, watched)
        for label in (1, 0)
    ]
    margin = start_from.summed_values() if start_from else F.lit(0.0)
    patterns = (
        binning.apply(labelled.withColumn("_margin", margin))
        .groupBy(*bin_columns, "_margin")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, count_conditions)
            )
        )
        .withColumn("_key", F.xxhash64(*bin_columns))
    )

    def pack_block(table: pa.Table) -> Block:
        counts = {name: table[name].to_numpy() for name in _COUNT_COLUMNS}
        return {
            "bins": np.stack(
                [table[name].to_numpy().astype(bin_dtype) for name in bin_columns]
            ),
            "margin": table["_margin"].to_numpy(),
            "keys": table["_key"].to_numpy(),
            **{
                name: n.astype(np.min_scalar_type(n.max()))
                for name, n in counts.items()
            },
        }

    with cached(patterns):
        pattern_count, *counts = patterns.agg(
            F.count("*"), *map(F.sum, _COUNT_COLUMNS)
        ).first()
        counts = [count or 0 for count in counts]
        with packed(patterns, pattern_count, bin_columns, pack_block) as blocks:
            patterns.unpersist()
            yield TrainingSet(
                labelled.sparkSession,
                binning,
                blocks,
                pattern_count,
                train_rows=sum(counts[:2]),
                watch_rows=sum(counts[2:]),
                first_round=start_from.next_round if start_from else 1,
            )


@dataclass(frozen=True)
class TrainingSet:
    """Binned training data cached on the executors."""

    spark: SparkSession
    binning: Binning
    blocks: RDD
    pattern_count: int
    train_rows: int
    watch_rows: int
    first_round: int

    def boost(
        self, settings: BoostingSettings, measure_loss: bool = False
    ) -> Iterator[BoostingRound]:
        """Grow one tree per round, up to round `settings.rounds`. The caller may stop early.

        Sampling depends only on the seed, the round number and the patterns, so a run that is
        stopped and resumed, on any cluster, produces the same trees.
        """
        with EvolvingBlocks(self.spark, self.blocks, self.pattern_count) as blocks:
            for round_no in range(self.first_round, settings.rounds + 1):
                plan = self._plan(settings, round_no)
                with self._sample(blocks, plan, settings.row_share) as sample:
                    nodes = growth.grow_tree(plan, sample)
                blocks.advance(
                    partial(
                        _update_margins,
                        routing=growth.build_routing_table(nodes, plan.layout),
                        depth=nodes[-1].node_no.bit_length() - 1,
                        values=np.array([node.value for node in nodes]),
                    )
                )
                losses = (
                    compute_mean_losses(
                        blocks, _block_losses, (self.train_rows, self.watch_rows)
                    )
                    if measure_loss
                    else ()
                )
                yield BoostingRound(round_no, nodes, *losses)

    def nodes(self, rounds: Sequence[BoostingRound]) -> list[Node]:
        """Convert the trees in `rounds` to node table rows, decoding bins into categories and thresholds."""
        encoding = self.binning.encoding
        features = list(self.binning.sizes)
        tree_nodes = [
            (boosting_round.round_no, node)
            for boosting_round in rounds
            for node in boosting_round.nodes
        ]
        split_bins = {
            (features[n.feature], n.bin_no)
            for _, n in tree_nodes
            if n.feature is not None
        }
        values = self.binning.values_of(split_bins)

        def decode_node(tree_no: int, node: GrownNode) -> Node:
            row = Node(tree_no, node.node_no, node_value=node.value)
            if node.feature is None:
                return row
            feature = features[node.feature]
            value = values[feature, node.bin_no]
            if feature in encoding.categorical:
                # One-hot value 1 must go right and 0 must go left, even if either is the missing marker.
                split_fields = {"category": value, "threshold": CATEGORY_THRESHOLD}
                return row._replace(
                    feature=feature,
                    missing_left=self.binning.missing != 1,
                    **split_fields
                )
            split_fields = {
                "fill_value": encoding.fill_values[feature],
                "threshold": value,
            }
            return row._replace(
                feature=feature, missing_left=node.missing_left, **split_fields
            )

        return [decode_node(tree_no, node) for tree_no, node in tree_nodes]

    def model(self, rounds: Sequence[BoostingRound]) -> BoosterModel:
        """Build a model from the trees in `rounds`."""
        return BoosterModel(
            self.nodes(rounds), self.binning.encoding.roles, self.binning.missing
        )

    def _plan(self, settings: BoostingSettings, round_no: int) -> growth.TreePlan:
        encoding = self.binning.encoding
        sizes = self.binning.sizes
        layout = HistogramLayout(
            sizes=np.array(list(sizes.values())),
            first_slots=np.array(list(encoding.first_slots.values())),
            is_categorical=np.array([name in encoding.categorical for name in sizes]),
        )
        rules = settings.split_rules(self.train_rows)
        colsample_rates = (
            settings.columns_per_tree,
            settings.columns_per_level,
            settings.columns_per_node,
        )
        seed = (settings.seed, round_no)
        return growth.TreePlan(
            layout,
            rules,
            encoding.width,
            settings.max_depth,
            settings.rate,
            colsample_rates,
            seed,
        )

    def _sample(
        self, blocks: EvolvingBlocks, plan: growth.TreePlan, share: float
    ) -> AbstractContextManager[RDD]:
        """Sample the rows for one round, caching the sample if it is too large to grow a tree in a few passes."""
        sample = blocks.current.map(
            partial(draw_sample, share=share, seed=plan.seed, unit=plan.rules.unit)
        )
        return cached_if(
            plan.max_depth > 1 and self.train_rows * share > growth.MAX_SUBTREE_ROWS,
            sample,
        )


def _update_margins(
    block: Block, routing: np.ndarray, depth: int, values: np.ndarray
) -> Block:
    leaf_indices = route_rows(routing, depth, block["bins"])
    return block | {"margin": block["margin"] + values.take(leaf_indices)}


def _block_losses(block: Block) -> np.ndarray:
    margin = block["margin"]
    return np.array(
        [
            total_log_loss(margin, block["positives"], block["negatives"]),
            total_log_loss(margin, block["watch_positives"], block["watch_negatives"]),
        ]
    )

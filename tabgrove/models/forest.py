"""Random forests trained on histograms of the non-zero feature slots.

All trees grow one level per pass, so a forest of depth 5 needs five passes. Storage per row depends only on
its non-zero entries, not on the vector length or the number of trees: bootstrap samples are recomputed
from hashes in each pass rather than stored.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.models.blocks import Block
from tabgrove.models.draws import NODE_DRAW, NodeFeatureSampler, RowSampler
from tabgrove.models.nodes import CATEGORY_THRESHOLD, Node
from tabgrove.models.settings import ForestSettings
from tabgrove.models.slots import slot_name, slot_of
from tabgrove.models.sparse.binning import BinCodeLayout
from tabgrove.models.sparse.columns import SparseColumns
from tabgrove.models.sparse.growth import (
    GrownTree,
    TreeGrowthConfig,
    grow_trees,
    to_node_rows,
)
from tabgrove.models.sparse.table import (
    SparseTable,
    build_encoded_examples,
    sparse_table,
    extract_vector_examples,
)
from tabgrove.models.trees import ForestModel
from tabgrove.models.tuning import Learner
from tabgrove.operators.encoding import FEATURES_COL, FeatureEncoder, FeatureEncoding
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import create_local_df, materialize_to_parquet

# Deep trees are trained in batches, to limit each pass to roughly this many open nodes.
MAX_OPEN_NODES = 8192


class GiniCriterion(NamedTuple):
    """Gini impurity split criterion, computed from each node's class-1 and total row counts."""

    min_rows: int = 1

    def fills_child(self, sums: np.ndarray) -> np.ndarray:
        return sums[1] >= self.min_rows

    def gain(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the impurity decrease times the node's row count. This form is exactly 0 for equal class ratios."""
        weight = 2.0 * left[1] * right[1] / np.maximum(left[1] + right[1], 1)
        return weight * (self.value(left) - self.value(right)) ** 2

    def value(self, sums: np.ndarray) -> np.ndarray:
        positive_count, row_count = sums
        return np.where(row_count > 0, positive_count / np.maximum(row_count, 1), 0.5)


class RandomForest(Learner):
    """Fits a `PipelineModel` of an encoding and a forest to the columns in `roles` and the 0/1 label in `label_col`.

    The encoding is fitted on the training data unless a fitted one is given. Without `roles`, the forest
    trains on the dense or sparse vectors in `features_col` and needs no encoding. To sample `by_feature`
    in that case, pass `feature_starts`, the first slot of each feature.

    Training is deterministic across clusters and executor failures. Rows with any other label are
    ignored, and empty training data gives both classes the same probability. Every setting is also
    exposed as a parameter of the same name.
    """

    settings_type = ForestSettings

    def __init__(
        self,
        roles: ColumnRoles | None = None,
        settings: ForestSettings = ForestSettings(),
        encoding: FeatureEncoding | None = None,
        label_col: str = LABEL,
        features_col: str = FEATURES_COL,
        feature_starts: Sequence[int] | None = None,
    ):
        super().__init__(settings, label_col, features_col)
        self.roles = roles
        self.encoding = encoding
        self.feature_starts = feature_starts

    def fit_with_out_of_bag(
        self, dataset: DataFrame
    ) -> tuple[PipelineModel, DataFrame]:
        """Fit the model and return it with the out-of-bag scores of the training rows.

        Each row is scored only by trees that did not sample it, which replaces a holdout set. The scores have
        `label`, `p0` and the number of `copies` that share both. `p0` is null for rows sampled by every tree.
        """
        stages, examples, features_col = self._prepared(dataset)
        with _train_trees(examples, self.settings, self._drawn_features(stages)) as (
            table,
            trees,
        ):
            scores_df = _out_of_bag_scores(
                dataset.sparkSession, table, trees, self.settings
            )
            return PipelineModel(
                [*stages, _model(table, trees, features_col)]
            ), materialize_to_parquet(scores_df, "out-of-bag")

    def _fit(self, dataset: DataFrame) -> PipelineModel:
        stages, examples, features_col = self._prepared(dataset)
        with _train_trees(examples, self.settings, self._drawn_features(stages)) as (
            table,
            trees,
        ):
            return PipelineModel([*stages, _model(table, trees, features_col)])

    def _prepared(
        self, dataset: DataFrame
    ) -> tuple[list[FeatureEncoding], DataFrame, str]:
        """Return the preprocessing stages, the training examples and the name of the forest's vector column."""
        if self.roles is None:
            return (
                [],
                extract_vector_examples(
                    dataset, self.getLabelCol(), self.getFeaturesCol()
                ),
                self.getFeaturesCol(),
            )
        encoding = self.encoding or FeatureEncoder(self.roles).fit(dataset)
        return (
            [encoding],
            build_encoded_examples(dataset, self.getLabelCol(), encoding),
            FEATURES_COL,
        )

    def _drawn_features(self, stages: list[FeatureEncoding]) -> Sequence[int] | None:
        """Return the first slot of each feature if nodes sample whole features, otherwise None."""
        if not self.settings.by_feature:
            return None
        if not stages and self.feature_starts is None:
            raise ValueError(
                "To draw by feature from ready vectors, give their feature_starts."
            )
        return list(stages[0].first_slots.values()) if stages else self.feature_starts


def export_forest(model: PipelineModel) -> ForestModel:
    """Merge an encoding and its forest into one model that splits on columns and categories instead of slots."""
    encoding, forest = model.stages
    slot_features = encoding.meanings([slot_of(name) for name in forest.roles.features])

    def decode_node(node: Node) -> Node:
        if node.feature is None:
            return node
        feature, category = slot_features[slot_of(node.feature)]
        if category is None:
            return node._replace(
                feature=feature, fill_value=encoding.fill_values[feature]
            )
        return node._replace(
            feature=feature, category=category, threshold=CATEGORY_THRESHOLD
        )

    return ForestModel(list(map(decode_node, forest.nodes)), encoding.roles)


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's fraction of the forest's impurity reduction, summed over its slots, and its rank."""
    encoding, forest = model.stages
    gains = Counter()
    for name, gain in forest.gains.items():
        gains[encoding.feature_at(slot_of(name))] += gain
    features = [
        (name, slots, gains[name] / (gains.total() or 1))
        for name, slots in encoding.slot_counts.items()
    ]
    ranked = sorted(features, key=lambda feature: -feature[2])
    rows = [(*feature, rank_no) for rank_no, feature in enumerate(ranked, start=1)]
    return create_local_df(
        spark, rows, "feature string, slots int, importance double, rank_no int"
    )


def node_slots(
    width: int, seed: int, tree_no: int, node_nos: Sequence[int]
) -> np.ndarray:
    """Sample `ceil(sqrt(width))` candidate split slots for each node."""
    rngs = (
        np.random.default_rng([seed, tree_no, NODE_DRAW, node_no])
        for node_no in node_nos
    )
    return np.array(
        [rng.choice(width, ceil(sqrt(width)), replace=False) for rng in rngs]
    )


@contextmanager
def _train_trees(
    examples: DataFrame, settings: ForestSettings, feature_starts: Sequence[int] | None
) -> Iterator[tuple[SparseTable, list[GrownTree]]]:
    """Yield the training table and the trained trees. The table stays cached until the `with` block exits."""
    batch_size = min(max(MAX_OPEN_NODES >> settings.max_depth - 1, 1), settings.trees)
    with sparse_table(examples, None, settings.max_bins, batch_size) as table:
        config = _plan(table.bins.space, settings, feature_starts)
        batches = batched(range(1, settings.trees + 1), batch_size)
        yield table, [
            tree
            for tree_nos in batches
            for tree in grow_trees(config, table.blocks, tree_nos, table.row_weight)
        ]


def _plan(
    layout: BinCodeLayout,
    settings: ForestSettings,
    feature_starts: Sequence[int] | None,
) -> TreeGrowthConfig:
    """Build the growth config. Square-root slot samples are small enough to list; others only check stored slots."""
    config = TreeGrowthConfig(
        layout,
        GiniCriterion(settings.min_leaf_rows),
        settings.max_depth,
        2,
        partial(_class_counts_per_tree, settings),
    )
    if settings.node_share == 1:
        return config
    if feature_starts is not None:
        feature_starts = sorted(
            {0, *(start for start in feature_starts if 0 < start < layout.width)}
        )
    elif settings.node_share is None:
        return config._replace(
            slots=partial(node_slots, layout.width, settings.seed),
            draws=partial(_sample_counts_per_tree, settings),
        )
    return config._replace(
        admits=NodeFeatureSampler(
            layout.width, settings.node_share, settings.seed, feature_starts
        )
    )


def _model(
    table: SparseTable, trees: list[GrownTree], features_col: str
) -> ForestModel:
    gains = Counter()
    for splits in (level.splits for tree in trees for level in tree.levels):
        for code, gain in zip(
            splits.code[splits.is_made].tolist(), splits.gain[splits.is_made].tolist()
        ):
            gains[slot_name(code >> table.bins.space.bits)] += gain
    nodes = to_node_rows(
        [node for tree in trees for node in tree.coded_nodes(GiniCriterion())],
        table.bins,
    )
    return ForestModel.of_slots(nodes, features_col, gains=dict(gains))


def _out_of_bag_scores(
    spark: SparkSession,
    table: SparseTable,
    trees: list[GrownTree],
    settings: ForestSettings,
) -> DataFrame:
    """Compute out-of-bag scores, weighting each tree by the probability (1 - 1/c)**k that k draws miss one of c copies."""
    layout = table.bins.space

    def score_block(block: Block) -> tuple[list, list, list, list]:
        columns = SparseColumns.of_block(block)
        counts = block["counts"]
        weighted_votes, total_weights = np.zeros((2, len(counts)))
        for tree, (_, sampled) in zip(
            trees,
            _class_counts_per_tree(settings, block, [tree.tree_no for tree in trees]),
        ):
            oob_weights = (1 - 1 / counts) ** sampled * settings.bootstrap
            weighted_votes += oob_weights * tree.answers(
                columns, len(counts), layout, GiniCriterion()
            )
            total_weights += oob_weights
        return (
            block["labels"].astype(int).tolist(),
            counts.tolist(),
            weighted_votes.tolist(),
            total_weights.tolist(),
        )

    schema = f"{LABEL} array<int>, copies array<long>, votes array<double>, voters array<double>"
    blocks_df = spark.createDataFrame(
        table.blocks.map(score_block), schema, verifySchema=False
    )
    p0 = (1 - F.try_divide("votes", "voters")).alias("p0")
    return blocks_df.select(F.inline(F.arrays_zip(*blocks_df.columns))).select(
        LABEL, p0, "copies"
    )


def _sample_counts_per_tree(
    settings: ForestSettings,
    keys: np.ndarray,
    counts: np.ndarray,
    tree_nos: Sequence[int],
) -> Iterator[np.ndarray]:
    sampler = RowSampler(keys, counts, None if settings.bootstrap else 1)
    return (sampler((settings.seed, tree_no)) for tree_no in tree_nos)


def _class_counts_per_tree(
    settings: ForestSettings, block: Block, tree_nos: Sequence[int]
) -> Iterator[np.ndarray]:
    for counts in _sample_counts_per_tree(
        settings, block["keys"], block["counts"], tree_nos
    ):
        yield np.stack([counts * block["labels"], counts])

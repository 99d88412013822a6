"""Hyperparameters for the random forest and gradient boosting learners."""

from dataclasses import dataclass

from tabgrove.functions.values import DEFAULT_SEED
from tabgrove.models.histograms import GAIN_TOLERANCE, SplitRules


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Splits use Gini impurity and must leave at least `min_leaf_rows` sampled rows on each side. Each
    tree trains on a bootstrap sample, or on all rows if `bootstrap` is False. A slot's positive and
    negative values are binned separately, into at most `max_bins` bins each; with None, every value
    is a candidate threshold.

    Each node samples a `node_share` fraction of the slots, by default the square root of the slot
    count. With `by_feature` it samples features instead and considers all their slots, so that a
    high-cardinality feature with thousands of rare categories does not dominate the sample.
    """

    trees: int = 200
    max_depth: int = 5
    max_bins: int | None = 32
    bootstrap: bool = True
    seed: int = DEFAULT_SEED
    node_share: float | None = None
    by_feature: bool = False
    min_leaf_rows: int = 1

    def __post_init__(self):
        if self.trees < 1 or not 1 <= self.max_depth <= 30:
            raise ValueError(
                "A forest needs a tree, and max_depth must be from 1 to 30."
            )
        if self.min_leaf_rows < 1 or not (
            self.node_share is None or 0 < self.node_share <= 1
        ):
            raise ValueError(
                "min_leaf_rows must be at least 1, and node_share above 0 and at most 1."
            )


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters.

    A split must reduce the loss by more than `split_penalty` and leave a hessian sum of at least
    `min_child_weight` on both sides. A node's value is `-rate * G / (H + leaf_penalty)`. Each tree
    samples `row_share` of the rows and `columns_per_tree` of the encoded columns, each level
    `columns_per_level` of those, and each node `columns_per_node` of its level's. Inputs equal to
    `missing` follow each split's learned default direction. With `max_bins` None, every value is a
    candidate threshold. Ties are broken by feature order, then bin order, then missing values left;
    with `relative_ties`, gains are compared using a relative rather than an absolute tolerance.

    For vector input, `max_bins` applies separately to a slot's positive and negative values, and the
    tie tolerance is always absolute.
    """

    rounds: int = 100
    max_depth: int = 10
    rate: float = 0.3
    split_penalty: float = 0.5
    leaf_penalty: float = 1.0
    min_child_weight: float = 1.0
    row_share: float = 0.4
    columns_per_tree: float = 0.5
    columns_per_level: float = 1.0
    columns_per_node: float = 1.0
    missing: float | None = 0.0
    max_bins: int | None = 32
    relative_ties: bool = False
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        fractions = (
            self.row_share,
            self.columns_per_tree,
            self.columns_per_level,
            self.columns_per_node,
        )
        if not all(0 < fraction <= 1 for fraction in fractions):
            raise ValueError("Row and column shares must be above 0 and at most 1.")
        if not 1 <= self.max_depth <= 30:
            raise ValueError("max_depth must be from 1 to 30.")

    def split_rules(self, row_count: int) -> SplitRules:
        """Return the split rules for a training set of `row_count` rows."""
        return SplitRules(
            # Use the smallest quantization step for which the gradient sum over all rows fits in 64 bits.
            unit=2.0 ** -min(62 - row_count.bit_length(), 52),
            leaf_penalty=self.leaf_penalty,
            split_penalty=self.split_penalty,
            min_child_weight=self.min_child_weight,
            tie_tolerance=GAIN_TOLERANCE,
            relative_ties=self.relative_ties,
        )

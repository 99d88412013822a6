"""Tree models that score rows directly from a node table.

They read raw feature columns or a vector column, so no fitted encoding is required. They are
stateless, so they also support streaming DataFrames. Like Spark ML classifiers, they add
`rawPrediction`, `probability` and `prediction`.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.functions.probability import probability_vector, sigmoid
from tabgrove.functions.values import column
from tabgrove.models.histograms import logistic
from tabgrove.models.nodes import MAX_NODES, Node, collect_nodes, nodes_to_dataframe
from tabgrove.models.slots import SlotInputs, entry_columns, slot_of
from tabgrove.models.walk import compile_trees, traverse_trees
from tabgrove.roles import ColumnRoles
from tabgrove.sources.stages import TablePersistenceMixin


class TreeModel(Model, TablePersistenceMixin):
    """A tree ensemble over the features in `roles`. Values equal to `missing` are routed by `missing_left`.

    If `features_col` is set, the features are slots of that vector and NaN is treated as 0.
    """

    def __init__(
        self,
        nodes: Sequence[Node],
        roles: ColumnRoles,
        missing: float | None,
        features_col: str | None = None,
    ):
        super().__init__()
        self.nodes = nodes
        self.roles = roles
        self.missing = missing
        self.features_col = features_col
        inputs, self.trees = compile_trees(nodes, roles, missing)
        self.inputs = inputs if features_col is None else SlotInputs(roles.continuous)

    @classmethod
    def of_slots(cls, nodes: Sequence[Node], features_col: str, **settings) -> Self:
        """Build a vector-input model from nodes that refer to slots by their `slot_name`."""
        split_features = sorted({node.feature for node in nodes} - {None}, key=slot_of)
        return cls(
            nodes,
            ColumnRoles(continuous=tuple(split_features)),
            features_col=features_col,
            **settings
        )

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match Spark ML's ensemble models."""
        return len(self.trees)

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        roles: ColumnRoles,
        max_nodes: int | None = MAX_NODES,
        **settings
    ) -> Self:
        """Load a model from a node table."""
        return cls(collect_nodes(table, max_nodes), roles, **settings)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a node table."""
        return nodes_to_dataframe(spark, self.nodes)

    def tested_features(self) -> list[str]:
        """Return the features that can affect a score, in feature order."""
        split_features = {
            condition.feature for tree in self.trees for condition in tree.questions
        }
        return [name for name in self.roles.features if name in split_features]

    def input_columns(self) -> list[Column]:
        """Return the feature columns, cast to the types that tree traversal expects."""
        if self.features_col is not None:
            return entry_columns(column(self.features_col))
        return [
            column(name).cast("string").alias(name) for name in self.roles.categorical
        ] + [column(name).cast("double").alias(name) for name in self.roles.continuous]

    def summed_values(self) -> Column:
        """Return a column that sums, in tree order, the values of the leaves each row reaches."""
        inputs, trees = self.inputs, self.trees

        @F.arrow_udf("double")
        def sum_of_trees(rows: pa.Array) -> pa.Array:
            total = np.zeros(len(rows))
            for tree, leaf_indices in traverse_trees(
                trees, inputs.of(pa.record_batch(rows)), len(rows)
            ):
                total += tree.values.take(leaf_indices)
            return pa.array(total)

        return sum_of_trees(F.struct(*self.input_columns()))

    def link(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function, for use on executors, that maps summed leaf values to class 1 probabilities."""
        raise NotImplementedError

    def _saved_state(self, spark: SparkSession) -> tuple[dict, DataFrame]:
        settings = {
            "categorical": self.roles.categorical,
            "continuous": self.roles.continuous,
            "missing": self.missing,
            "features_col": self.features_col,
        }
        return settings, self.to_table(spark).coalesce(1)

    @classmethod
    def _from_saved_state(cls, settings: dict, table: DataFrame) -> Self:
        roles = ColumnRoles(
            tuple(settings.pop("categorical")), tuple(settings.pop("continuous"))
        )
        return cls.from_table(table, roles, max_nodes=None, **settings)


class ForestModel(TreeModel):
    """Averages tree predictions. Adds `votes`, `p1`, `rawPrediction`, `probability` and `prediction`.

    `rawPrediction` holds each class's probability summed over the trees, and `votes` is the class 1 sum.
    With no trees, both are 0 and the other columns are null. `gains`, when available, holds the
    impurity decrease from the splits on each feature.
    """

    def __init__(
        self,
        nodes: Sequence[Node],
        roles: ColumnRoles,
        missing: float | None = None,
        features_col: str | None = None,
        gains: Mapping[str, float] | None = None,
    ):
        super().__init__(nodes, roles, missing, features_col)
        self.gains = gains or {}

    @classmethod
    def undecided(cls, roles: ColumnRoles, trees: int = 1) -> Self:
        """Build a forest that predicts equal probability for both classes."""
        return cls(
            [Node(tree_no, 1, node_value=0.5) for tree_no in range(1, trees + 1)], roles
        )

    def link(self) -> Callable[[np.ndarray], np.ndarray]:
        tree_count = len(self.trees)
        return lambda votes: (
            votes / tree_count if tree_count else np.full_like(votes, 0.5)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        p1 = F.col("p1")
        return (
            dataset.withColumn("votes", self.summed_values())
            .withColumn("p1", F.try_divide("votes", F.lit(len(self.trees))))
            .withColumn(
                "rawPrediction",
                array_to_vector(F.array(len(self.trees) - F.col("votes"), "votes")),
            )
            .withColumn("probability", probability_vector(p1))
            .withColumn("prediction", (p1 > 0.5).cast("double"))
        )

    def _saved_state(self, spark: SparkSession) -> tuple[dict, DataFrame]:
        settings, table = super()._saved_state(spark)
        return settings | {"gains": self.gains}, table


class BoosterModel(TreeModel):
    """Sums tree outputs into log-odds. Adds `margin`, `p1`, `rawPrediction`, `probability` and `prediction`.

    `rawPrediction` holds the log-odds of both classes: `[-margin, margin]`.
    """

    def __init__(
        self,
        nodes: Sequence[Node],
        roles: ColumnRoles,
        missing: float | None = 0.0,
        features_col: str | None = None,
    ):
        super().__init__(nodes, roles, missing, features_col)

    @property
    def next_round(self) -> int:
        """The round number at which boosting resumes."""
        return self.trees[-1].tree_no + 1 if self.trees else 1

    def link(self) -> Callable[[np.ndarray], np.ndarray]:
        return logistic

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margin = F.col("margin")
        return (
            dataset.withColumn("margin", self.summed_values())
            .withColumn("p1", sigmoid(margin))
            .withColumn("rawPrediction", array_to_vector(F.array(0.0 - margin, margin)))
            .withColumn("probability", probability_vector(F.col("p1")))
            .withColumn("prediction", (margin > 0).cast("double"))
        )

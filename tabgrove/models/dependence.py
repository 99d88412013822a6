"""Partial dependence: a model's mean prediction when one feature is set to the same value in every row.

Rescoring the table for each value would take thousands of passes. Two optimizations reduce that to one:

- Values that no split distinguishes form an *equivalence class*, and a model has few such classes.
- When one feature changes, a row can only reach leaves whose path conditions its other features
  satisfy. A single traversal records, in a bitmask per leaf, which features violate those conditions.
  A matrix product with the leaves each class allows then gives the row's raw score for every class.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.models.trees import TreeModel
from tabgrove.models.walk import ModelInputs, Tree
from tabgrove.operators.cleaning import cast_numerics, fill_categoricals
from tabgrove.operators.profiling import unpivot_features
from tabgrove.runtime import create_local_df

# Violation masks have 16 bits: one per feature in the sweep, and the last shared by all other features.
_FEATURES_PER_SWEEP = 15

# Number of (leaf, row) pairs that a task processes at a time.
_CELLS = 2**19


def partial_dependence(model: TreeModel, rows: DataFrame) -> DataFrame:
    """Return the row count `n` and exact `mean_p1` for each observed `category` or `value` of each `feature`.

    `mean_p1` is the mean probability of class 1 over all rows, with the feature set to that value and
    the other features unchanged. Null categories are treated as `unknown`, and null numbers are omitted.
    Cardinality is not limited, as only the means of the equivalence classes are collected to the driver.
    """
    roles = model.roles
    classes = ValueEquivalenceClasses(model.inputs, model.trees, model.missing)
    rows = cast_numerics(
        fill_categoricals(rows, roles.categorical), roles.continuous
    ).select(*model.input_columns())
    values = unpivot_features(rows, roles.categorical, roles.continuous).groupBy(
        "feature", "category", "value"
    )
    values = values.agg(F.count("*").alias("n")).where(
        F.col("category").isNotNull() | F.col("value").isNotNull()
    )

    @F.arrow_udf("long")
    def get_class_no(
        features: pa.Array, categories: pa.Array, numeric_values: pa.Array
    ) -> pa.Array:
        return pa.array(classes.numbers(features, categories, numeric_values))

    classified_df = values.withColumn(
        "class_no", get_class_no("feature", "category", "value")
    )
    means_df = F.broadcast(_mean_probability_by_class(model, classes, rows))
    return classified_df.join(means_df, ["feature", "class_no"]).select(
        *values.columns, "mean_p1"
    )


class ValueEquivalenceClasses:
    """The equivalence classes of each feature, with one representative input per class in `stand_ins`.

    A categorical feature has one class for all categories not used in a split, then one per category used.
    A continuous feature has one class up to each threshold, one above the last, and one for the missing marker.
    """

    def __init__(
        self, inputs: ModelInputs, trees: Sequence[Tree], missing: float | None
    ):
        conditions = {condition for tree in trees for condition in tree.questions}
        self._categories = inputs.categories
        self._missing = missing
        self._thresholds = {
            name: np.unique(
                [
                    condition.threshold
                    for condition in conditions
                    if condition.feature == name
                ]
            )
            for name in inputs.continuous
        }
        self.stand_ins = {
            name: np.arange(-1, len(categories))
            for name, categories in inputs.categories.items()
        }
        for name, thresholds in self._thresholds.items():
            non_missing = np.where(
                thresholds == missing, np.nextafter(thresholds, -np.inf), thresholds
            )
            self.stand_ins[name] = np.array(
                [*non_missing, np.inf, *([] if missing is None else [missing])]
            )

    def numbers(
        self, features: pa.Array, categories: pa.Array, values: pa.Array
    ) -> np.ndarray:
        """Return the equivalence class index of each category or value within its feature."""
        class_nos = np.zeros(len(features), np.int64)
        for name in pc.unique(features).to_pylist():
            mask = pc.equal(features, name).to_numpy(zero_copy_only=False)
            if name in self._categories:
                split_categories = pa.array(self._categories[name], categories.type)
                class_nos[mask] = (
                    pc.index_in(categories.filter(mask), split_categories)
                    .fill_null(-1)
                    .to_numpy()
                    + 1
                )
            else:
                bounds = self._thresholds[name]
                numbers = values.filter(mask).to_numpy()
                class_nos[mask] = np.where(
                    numbers == self._missing,
                    len(bounds) + 1,
                    np.searchsorted(bounds, numbers),
                )
        return class_nos


class _TreePaths:
    """All root-to-leaf paths of the given trees, in breadth-first order. `values` holds each path's leaf value."""

    def __init__(self, trees: Sequence[Tree]):
        condition_ids, values, self._levels = {}, [], []
        frontier = [(tree, 0, False) for tree in trees]
        while frontier:
            leaf_mask = [
                done or (tree.children[2 * node : 2 * node + 2] == node).all()
                for tree, node, done in frontier
            ]
            values += [
                tree.values[node]
                for (tree, node, _), is_leaf in zip(frontier, leaf_mask)
                if is_leaf
            ]
            internal = [
                (tree, node)
                for (tree, node, _), is_leaf in zip(frontier, leaf_mask)
                if not is_leaf
            ]
            level_ids = [
                condition_ids.setdefault(
                    tree.questions[tree.question_of[node]], len(condition_ids)
                )
                for tree, node in internal
            ]
            self._levels.append((np.array(leaf_mask), np.array(level_ids, np.intp)))
            edges = [
                (tree, node, tree.children[2 * node + side])
                for side in (0, 1)
                for tree, node in internal
            ]
            frontier = [(tree, child, child == node) for tree, node, child in edges]
        self.questions = list(condition_ids)
        self.values = np.array(values)
        self._n_trees = len(trees)

    def outcomes(self, columns: Mapping[str, np.ndarray], row_count: int) -> np.ndarray:
        """Return whether each split condition sends each row right. Splits on features not in `columns` go left."""
        outcomes = np.zeros((len(self.questions), row_count), np.bool_)
        for goes_right, condition in zip(outcomes, self.questions):
            if condition.feature in columns:
                goes_right[:] = condition.sends_right(columns[condition.feature])
        return outcomes

    def objections(self, outcomes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return a violation mask per path and row: the OR of the `bits` of the path conditions the row fails."""
        left_violations = outcomes * bits[:, None]
        path_masks = [left_violations[:0]]
        node_masks = np.zeros((self._n_trees, outcomes.shape[1]), bits.dtype)
        for is_leaf, condition_ids in self._levels:
            path_masks.append(node_masks[is_leaf])
            internal = node_masks[~is_leaf]
            left = left_violations[condition_ids]
            node_masks = np.concatenate(
                [internal | left, internal | (left ^ bits[condition_ids, None])]
            )
        return np.concatenate(path_masks)


class _FeatureSweep:
    """Computes each row's raw score (the sum over all trees) for every equivalence class of a group of features."""

    def __init__(self, paths: _TreePaths, representatives: Mapping[str, np.ndarray]):
        self._paths = paths
        self._bit_of = {
            name: np.uint16(1 << index) for index, name in enumerate(representatives)
        }
        other_bit = 1 << _FEATURES_PER_SWEEP
        self._bits = np.array(
            [
                self._bit_of.get(condition.feature, other_bit)
                for condition in paths.questions
            ],
            np.uint16,
        )
        self._depending = {}
        self._by_class = {}
        fixed_values = []
        for name, inputs in representatives.items():
            violations = paths.objections(
                paths.outcomes({name: inputs}, len(inputs)), self._bits
            )
            allowed = violations & self._bit_of[name] == 0
            dependent = ~allowed.all(axis=1)
            self._depending[name], self._by_class[name] = (
                dependent,
                allowed[dependent].T * paths.values[dependent],
            )
            fixed_values.append(paths.values * ~dependent)
        self._fixed = np.array(fixed_values)

    def __call__(self, outcomes: np.ndarray) -> Iterator[tuple[str, np.ndarray]]:
        violations = self._paths.objections(outcomes, self._bits)
        for (name, bit), fixed_scores in zip(
            self._bit_of.items(), self._fixed @ (violations == 0).astype(float)
        ):
            reachable = violations[self._depending[name]] & ~bit == 0
            yield name, fixed_scores + self._by_class[name] @ reachable.astype(float)


def _mean_probability_by_class(
    model: TreeModel, classes: ValueEquivalenceClasses, rows: DataFrame
) -> DataFrame:
    """Return `mean_p1` by `feature` and `class_no`. The result has at most one row per node plus two per feature."""
    spark = rows.sparkSession
    inputs = model.inputs
    trees = model.trees
    link = model.link()

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        paths = _TreePaths(trees)
        totals = {
            name: np.zeros(len(values)) for name, values in classes.stand_ins.items()
        }
        sweeps = [
            _FeatureSweep(paths, dict(group))
            for group in batched(classes.stand_ins.items(), _FEATURES_PER_SWEEP)
        ]
        row_count = 0
        step = max(_CELLS // (len(paths.values) + 1), 1)
        for batch in batches:
            outcomes = paths.outcomes(
                inputs.of(pa.record_batch(batch["row"])), len(batch)
            )
            counts = batch["count"].to_numpy()
            row_count += counts.sum()
            for start in range(0, len(batch), step):
                for name, sums in (
                    item
                    for sweep in sweeps
                    for item in sweep(outcomes[:, start : start + step])
                ):
                    totals[name] += link(sums) @ counts[start : start + step]
        for name, sums in totals.items():
            columns = [
                [name] * len(sums),
                np.arange(len(sums)),
                sums,
                np.full(len(sums), row_count),
            ]
            yield pa.record_batch(columns, ["feature", "class_no", "total", "n"])

    # The deduplicated rows are small but expensive to process, so repartition to keep AQE from coalescing them.
    num_partitions = max(
        spark.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    )
    distinct_df = (
        rows.select(F.struct("*").alias("row"))
        .groupBy("row")
        .count()
        .repartition(num_partitions)
    )
    sums_df = distinct_df.mapInArrow(
        compute_partial_sums, "feature string, class_no long, total double, n long"
    )
    means_df = sums_df.groupBy("feature", "class_no").agg(
        F.try_divide(F.sum("total"), F.sum("n"))
    )
    return create_local_df(
        spark, means_df.collect(), "feature string, class_no long, mean_p1 double"
    )

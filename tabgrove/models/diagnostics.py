"""Diagnostics for trained models on labelled data: per-round loss and permutation importance."""

from collections.abc import Collection, Container, Iterator, Mapping, Sequence
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.probability import PROBABILITY_FLOOR
from tabgrove.functions.values import DEFAULT_SEED, deterministic_uniform
from tabgrove.models.slots import slot_of
from tabgrove.models.trees import BoosterModel, TreeModel
from tabgrove.models.walk import (
    MAX_PERMUTED_GROUPS,
    compute_permutation_deltas,
    traverse_trees,
)
from tabgrove.operators.evaluation import normalize_scores, score_log_loss
from tabgrove.operators.grouping import with_rank
from tabgrove.roles import LABEL, ColumnRoles
from tabgrove.runtime import create_local_df

LOSS_TOLERANCE = 1e-9

DEFAULT_SHUFFLES = 4

_IMPORTANCE_SCHEMA = (
    "feature string, n bigint, base_log_loss double, loss_increase double"
)


def loss_by_round(model: BoosterModel, labelled_df: DataFrame) -> DataFrame:
    """Return the number of `correct` predictions and the `log_loss` after each boosting round, in a single scan.

    `is_best` marks the first round whose loss is within `LOSS_TOLERANCE` of the minimum.
    """
    inputs, trees = model.inputs, model.trees

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_positive = batch[LABEL].to_numpy() == 1
            margin, sums = np.zeros(len(batch)), []
            for tree, leaves in traverse_trees(trees, inputs.of(batch), len(batch)):
                margin += tree.values.take(leaves)
                with np.errstate(over="ignore"):
                    p1 = 1 / (1 + np.exp(-margin))
                num_correct = np.count_nonzero((margin > 0) == is_positive)
                sums.append(
                    (
                        tree.tree_no,
                        len(batch),
                        num_correct,
                        _total_log_loss(p1, is_positive),
                    )
                )
            if sums and len(batch):
                yield pa.record_batch(
                    list(map(list, zip(*sums))), ["tree_no", "n", "correct", "loss"]
                )

    rounds = (
        labelled_df.select(LABEL, *model.input_columns())
        .mapInArrow(
            compute_partial_sums,
            "tree_no bigint, n bigint, correct bigint, loss double",
        )
        .groupBy("tree_no")
        .agg(
            F.sum("n"), F.sum("correct"), (F.sum("loss") / F.sum("n")).alias("log_loss")
        )
        .collect()
    )
    min_loss = min((row.log_loss for row in rounds), default=0)
    best_tree_no = min(
        (row.tree_no for row in rounds if row.log_loss <= min_loss + LOSS_TOLERANCE),
        default=0,
    )
    return create_local_df(
        labelled_df.sparkSession,
        [(*row, row.tree_no == best_tree_no) for row in sorted(rounds)],
        "tree_no int, n bigint, correct bigint, log_loss double, is_best boolean",
    )


def permutation_importance(
    model: Transformer,
    labelled_df: DataFrame,
    roles: ColumnRoles,
    key_cols: Sequence[str],
    used_features: Sequence[str] | None = None,
    seed: int = DEFAULT_SEED,
    shuffles: int = DEFAULT_SHUFFLES,
) -> DataFrame:
    """Return the increase in log-loss when each feature's values are permuted across the rows.

    Rows are ordered randomly, and each takes its value from a donor row at a fixed cyclic offset. Every
    value is thus used equally often, and one join covers all features. The result is averaged over
    `shuffles` offsets; using as many offsets as rows gives the exact expectation. Features outside
    `used_features` get 0. A forest or booster that reads columns needs no permuted copies of the rows.
    """
    spark = labelled_df.sparkSession
    permuted_cols = list(roles.features if used_features is None else used_features)
    row_count = labelled_df.count()
    if row_count == 0:
        return create_local_df(spark, [], _IMPORTANCE_SCHEMA)

    if isinstance(model, TreeModel) and model.trees and model.features_col is None:
        groups = {name: {name} & set(permuted_cols) for name in roles.features}
        input_df = labelled_df.select(*key_cols, LABEL, *model.input_columns())
        by_feature = {
            row.feature: row
            for row in _grouped_permutation_importance(
                model, input_df, row_count, key_cols, groups, seed, shuffles
            ).collect()
        }
        return create_local_df(
            spark, [by_feature[name] for name in roles.features], _IMPORTANCE_SCHEMA
        )

    # The null variant is the unpermuted baseline, and is scored only once per row.
    variant = F.col("_variant")
    variants_df = (
        _with_permuted_columns(
            labelled_df, row_count, roles.features, key_cols, seed, shuffles
        )
        .withColumn(
            "_variant", F.explode(F.lit([None, *permuted_cols]).cast("array<string>"))
        )
        .where(variant.isNotNull() | (F.col("_turn") == 0))
        .withColumns(
            {
                name: F.when(variant == name, F.col("_lent")[name]).otherwise(
                    F.col(name)
                )
                for name in permuted_cols
            }
        )
    )
    scores_df = normalize_scores(model.transform(variants_df))
    losses = dict(scores_df.groupBy(variant).agg(F.avg(score_log_loss())).collect())
    base_loss = losses[None]
    importances = [
        (name, row_count, base_loss, losses.get(name, base_loss) - base_loss)
        for name in roles.features
    ]
    return create_local_df(spark, importances, _IMPORTANCE_SCHEMA)


def slot_permutation_importance(
    model: TreeModel,
    labelled_df: DataFrame,
    key_cols: Sequence[str],
    features: Mapping[str, Container[int]] | None = None,
    seed: int = DEFAULT_SEED,
    shuffles: int = DEFAULT_SHUFFLES,
) -> DataFrame:
    """Compute `permutation_importance` for a forest or booster that reads feature vectors of any length.

    The slots of each entry in `features` are permuted together, so one-hot encodings stay valid. By default
    each slot used in a split is its own feature. No permuted vectors are built: each task swaps the stored
    entries and resumes traversal from the affected nodes. Empty input gives an empty result.
    """
    if model.features_col is None:
        raise ValueError("The model reads columns; use permutation_importance.")
    split_features = model.tested_features()
    if features is None:
        groups = {name: {name} for name in split_features}
    else:
        groups = {
            feature: {name for name in split_features if slot_of(name) in slots}
            for feature, slots in features.items()
        }
    input_df = labelled_df.where(F.col(LABEL).isin(0, 1)).select(
        *key_cols, LABEL, *model.input_columns()
    )
    row_count = input_df.count()
    if row_count == 0:
        return create_local_df(labelled_df.sparkSession, [], _IMPORTANCE_SCHEMA)
    return _grouped_permutation_importance(
        model, input_df, row_count, key_cols, groups, seed, shuffles
    )


def _grouped_permutation_importance(
    model: TreeModel,
    input_df: DataFrame,
    row_count: int,
    key_cols: Sequence[str],
    groups: Mapping[str, Collection[str]],
    seed: int,
    shuffles: int,
) -> DataFrame:
    """Compute the importance of named feature groups. `input_df` has the key, label and model inputs, in that order."""
    inputs = model.inputs
    trees = model.trees
    link = model.link()

    def compute_batch_losses(batch: pa.RecordBatch) -> Iterator[float]:
        """Yield the batch's row count, its total baseline loss, then its total loss with each group permuted."""
        original = inputs.of(batch)
        permuted = inputs.of(pa.record_batch(batch["_lent"]))
        size = len(batch)
        raw_scores = sum(
            (
                tree.values.take(leaves)
                for tree, leaves in traverse_trees(trees, original, size)
            ),
            np.zeros(size),
        )
        is_positive = batch[LABEL].to_numpy() == 1
        yield size
        yield _total_log_loss(link(raw_scores), is_positive)
        for group_chunk in batched(groups.values(), MAX_PERMUTED_GROUPS):
            for delta in compute_permutation_deltas(
                trees, original, permuted, group_chunk, size
            ):
                yield _total_log_loss(link(raw_scores + delta), is_positive)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = pa.array(list(groups), pa.string())
        sums = sum(
            (np.fromiter(compute_batch_losses(batch), float) for batch in batches),
            np.zeros(len(names) + 2),
        )
        pair_count, base_loss = sums[:2, None].repeat(len(names), axis=1)
        yield pa.record_batch(
            {
                "feature": names,
                "pairs": pair_count,
                "base": base_loss,
                "rise": sums[2:] - base_loss,
            }
        )

    input_cols = input_df.columns[len(key_cols) + 1 :]
    paired_df = _with_permuted_columns(
        input_df, row_count, input_cols, key_cols, seed, shuffles
    ).where(F.col(LABEL).isin(0, 1))
    schema = "feature string, pairs double, base double, rise double"
    sums_df = paired_df.select(LABEL, *input_cols, "_lent").mapInArrow(
        compute_partial_sums, schema
    )
    return sums_df.groupBy("feature").agg(
        F.lit(row_count).cast("long").alias("n"),
        F.try_divide(F.sum("base"), F.sum("pairs")).alias("base_log_loss"),
        F.try_divide(F.sum("rise"), F.sum("pairs")).alias("loss_increase"),
    )


def _total_log_loss(p1: np.ndarray, is_positive: np.ndarray) -> float:
    return -np.log(
        np.maximum(np.where(is_positive, p1, 1 - p1), PROBABILITY_FLOOR)
    ).sum()


def _with_permuted_columns(
    labelled_df: DataFrame,
    row_count: int,
    columns: Sequence[str],
    key_cols: Sequence[str],
    seed: int,
    shuffles: int,
) -> DataFrame:
    """Repeat each row once per permutation (`_turn`), adding its donor row's `columns` as the struct `_lent`."""
    shuffles = min(row_count, shuffles)
    first_offset = 0 if shuffles == row_count else 1
    randomized_df = labelled_df.select(
        *key_cols,
        LABEL,
        *columns,
        deterministic_uniform(key_cols, "shuffle", seed).alias("_draw"),
    )
    ranked_df = with_rank(randomized_df, [], ["_draw", *key_cols], "_seat", "_size")
    donors_df = ranked_df.select(
        F.col("_seat").alias("_lender"), F.struct(*columns).alias("_lent")
    )
    paired_df = (
        ranked_df.withColumn(
            "_turn", F.explode(F.sequence(F.lit(0), F.lit(shuffles - 1)))
        )
        .withColumn(
            "_lender", (F.col("_seat") + first_offset + F.col("_turn")) % row_count
        )
        .join(donors_df, "_lender")
    )
    # These rows are small but expensive to score, so repartition to keep AQE from coalescing them.
    num_partitions = max(
        labelled_df.sparkSession.sparkContext.defaultParallelism,
        ceil(row_count * shuffles / 1_000_000),
    )
    return paired_df.repartition(num_partitions, "_lender")

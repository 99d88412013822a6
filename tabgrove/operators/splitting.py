"""Deterministic train/test splits, folds and samples.

A row's assignment depends only on its key. Unlike with `randomSplit`, it is stable when rows are
added, reordered or repartitioned, or when a failed task is retried.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.functions.values import DEFAULT_SEED, deterministic_uniform
from tabgrove.runtime import checkpoint_to_shared_dir

TRAIN_SHARE = 0.7


def with_row_key(df: DataFrame, key_col: str = "row_key") -> DataFrame:
    """Add a surrogate key. It is stable for the returned DataFrame, but not across reads of the source."""
    return checkpoint_to_shared_dir(
        df.withColumn(key_col, F.monotonically_increasing_id())
    )


def is_train(
    key_cols: Sequence[str], share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects training rows with probability `share`, without stratification."""
    return deterministic_uniform(key_cols, "split", seed) < share


def with_train_test_split(
    df: DataFrame,
    key_cols: Sequence[str],
    share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `side` column with the value `train` or `test`."""
    return df.withColumn(
        "side", F.when(is_train(key_cols, share, seed), "train").otherwise("test")
    )


def split(
    df: DataFrame,
    key_cols: Sequence[str],
    share: float = TRAIN_SHARE,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into disjoint training and test sets that together contain every row."""
    is_train_row = is_train(key_cols, share, seed)
    return df.where(is_train_row), df.where(~is_train_row)


def fold_no(
    key_cols: Sequence[str], num_folds: int, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniformly distributed fold number from 1 to `num_folds`."""
    return (
        F.floor(deterministic_uniform(key_cols, "fold", seed) * num_folds) + 1
    ).cast("int")


def is_in_sample(
    key_cols: Sequence[str], share: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that samples rows with probability `share`, independently of the train/test split.

    Samples are nested: a larger sample contains every smaller one.
    """
    return deterministic_uniform(key_cols, "sample", seed) < share

"""Helpers for reading and sampling corpus tables and locating tokenizer vocabulary files."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text` and any metadata columns, such as `source`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and the 0/1 columns `quality` and `toxic`."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark texts used for model evaluation: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR.

    Only the driver opens the file; its contents are shipped to tasks with the job.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(tokenizer_dir, name)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in a text column."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and sanitized `text` to avoid name collisions with an operator's own columns."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def sample_by_key_hash(df: DataFrame, key_cols: Sequence[str], n: int) -> DataFrame:
    """Return a deterministic sample of `n` rows, or all if there are fewer, with the hash of `key_cols` as `draw`.

    A prefilter leaves about 2n candidates for the final sort and limit, regardless of the partition count.
    """
    fraction = min((2 * n + 100) / max(df.count(), 1), 1.0)
    hashed_df = df.withColumn("draw", F.xxhash64(*key_cols))
    return (
        hashed_df.where(F.col("draw") <= (2 * fraction - 1) * 2**63)
        .orderBy("draw")
        .limit(n)
    )

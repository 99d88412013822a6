"""End-to-end pipeline from raw documents to packed training sequences.

Each stage consumes the full output of the previous stage and is materialized to shared storage,
so losing an executor never recomputes an earlier stage. Every stage except the last preserves the
columns of `documents`, regardless of their names. All stages process texts of any length without
truncation, return an empty table for empty input, and start by releasing unused driver memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.llm import exact_dedup, near_dedup, packing, secret_scan, toxicity
from tabgrove.llm.corpus import read_documents, tokenizer_path
from tabgrove.llm.queries import BYTE_TOKENIZER, PACKING_END_ID, train_toxicity_model
from tabgrove.runtime import (
    release_driver_memory,
    scratch_tables,
    scratch_work,
    materialize_to_parquet,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`.

    Rows are classified by text only, regardless of id. Null and empty texts are not toxic.
    """
    release_driver_memory(spark)
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null and empty texts are treated as equal, null ids rank lowest, and identical rows collapse to one.
    """
    release_driver_memory(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Rows with no words or a null
    id are kept. Rows that share an id are kept or dropped together.
    """
    release_driver_memory(spark)
    return near_dedup.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update `n_chars` if the column exists.

    All rows are kept regardless of id, and null texts stay null.
    """
    release_driver_memory(spark)
    redacted_df = secret_scan.redact_secrets(
        docs,
        secret_scan.fit_randomness_model(secret_scan.generate_labelled_samples(docs)),
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return redacted_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token ids and their checksum.

    All rows are packed regardless of id. A null or empty text yields only the end-of-text token.
    """
    release_driver_memory(spark)
    segments_df = packing.pack_documents(
        docs, tokenizer_path(BYTE_TOKENIZER), PACKING_END_ID
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


PIPELINE_STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, retaining only the final stage's output.

    A stage's temporary data, such as a copy of its input, is deleted before the next stage starts.
    """
    *filter_stages, (last_name, last_stage) = PIPELINE_STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark, "corpus-pipeline") as materialize:
        for name, stage in filter_stages:
            with scratch_work(spark, name):
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_to_parquet(last_stage(spark, docs, sf_dir), last_name)

"""Tokenised corpora stored as Re-Pair grammars, with random access to individual documents.

A corpus is a directory containing two Parquet tables. `shards` has one row per run of documents
that are consecutive by `doc_id`, holding their ids, their token counts and the grammar of all their
tokens. Terminals and expansion lengths are little-endian unsigned 32-bit integers, and symbols are
bit-packed at the minimum width. Each task writes one `part` of consecutive shards, and `parts`
stores the starting token offset of each part. `parts` is written last, so a corpus without it is
incomplete.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgrove.llm.batches import (
    binary_array,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from tabgrove.llm.corpus import select_id_and_text
from tabgrove.llm.grammar import Grammar, compress, pack_symbols, unpack_symbols
from tabgrove.llm.tokenizing import broadcast_library_encoder, append_end_id
from tabgrove.runtime import broadcast_if_small

_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, first_id long, last_id long, doc_ids array<long>, "
    "doc_tokens array<long>, symbol_bits int, terminals binary, rules binary, lengths binary, sequence binary"
)
_PART_SCHEMA = "part int, part_start long"
# Each shard row is megabytes in size, so the Parquet writer must check its buffer size after every row.
_PAGE_SIZE_CHECK_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}
_ROW_GROUP_BYTES = 16 * 2**20


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenise each text, append `end_id`, and write the tokens to a new directory in ascending `doc_id` order.

    A null or empty text produces only `end_id`. Null ids sort first. Rows with duplicate ids are all
    written, ordered by a hash of their text. A very long text is never split or truncated; its shard
    grows instead. Other columns are ignored, and empty input produces a corpus with no shards.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_library_encoder(spark, tokenizer_file)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in split_batches(batches):
            ids, offsets = append_end_id(*get_encoder()(batch["text"]), end_id)
            yield _build_shard_row(
                TaskContext.get().partitionId(),
                start,
                batch["doc_id"],
                offsets,
                compress(ids),
            )
            start += len(ids)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        **_PAGE_SIZE_CHECK_OPTIONS,
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.enable.dictionary": False,
    }
    map_batches(sorted_df, build_shards, _SHARD_SCHEMA).write.options(
        **options
    ).parquet(f"{path}/shards")
    # There is only one row per write task, so an unpartitioned window is safe for the running total.
    part_totals_df = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_totals_df.select("part", part_start.alias("part_start")).write.parquet(
        f"{path}/parts"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` for all documents, or only for those in `doc_ids`.

    `start` is the document's token offset in the corpus, and `ids` holds little-endian unsigned 32-bit
    integers. With `doc_ids`, only matching shards are read and only those documents' symbols are expanded.
    """
    shards_df = _read_shards(spark, path)
    if doc_ids is not None:
        in_range = (F.col("last_id") >= min(doc_ids, default=0)) & (
            F.col("first_id") <= max(doc_ids, default=0)
        )
        shards_df = shards_df.where(
            in_range
            & F.arrays_overlap("doc_ids", F.lit(list(doc_ids)).cast("array<long>"))
        )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield _decode_shard_documents(
                    batch.slice(row_index, 1).to_pylist()[0], doc_ids
                )

    parts_df = broadcast_if_small(
        spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    )
    return map_batches(
        shards_df.join(parts_df, "part"),
        decode_shards,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _build_shard_row(
    part: int, start: int, doc_ids: pa.Array, offsets: np.ndarray, grammar: Grammar
) -> pa.RecordBatch:
    non_null_ids = doc_ids.drop_null().to_pylist() or [None]
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "start_in_part": pa.array([start], pa.int64()),
            "n_tokens": offsets[-1:],
            "first_id": pa.array(non_null_ids[:1], pa.int64()),
            "last_id": pa.array(non_null_ids[-1:], pa.int64()),
            "doc_ids": pa.array([doc_ids.to_pylist()], pa.list_(pa.int64())),
            "doc_tokens": pa.array([np.diff(offsets)], pa.list_(pa.int64())),
            "symbol_bits": pa.array([grammar.symbol_bits], pa.int32()),
            "terminals": [grammar.terminals.tobytes()],
            "rules": [pack_symbols(grammar.rules, grammar.symbol_bits)],
            "lengths": [grammar.lengths.tobytes()],
            "sequence": [pack_symbols(grammar.sequence, grammar.symbol_bits)],
        }
    )


def _decode_shard_documents(
    shard: dict, requested_doc_ids: Sequence[int] | None
) -> pa.RecordBatch:
    grammar = Grammar(
        terminals=np.frombuffer(shard["terminals"], "<u4"),
        rules=unpack_symbols(shard["rules"], shard["symbol_bits"]).reshape(-1, 2),
        lengths=np.frombuffer(shard["lengths"], "<u4"),
        sequence=unpack_symbols(shard["sequence"], shard["symbol_bits"]),
    )
    doc_ids = pa.array(shard["doc_ids"], pa.int64())
    token_counts = np.array(shard["doc_tokens"], np.int64)
    offsets = lengths_to_offsets(token_counts)
    if requested_doc_ids is None:
        doc_indices = np.arange(len(token_counts))
        ids = grammar.decode(offsets[:1], offsets[-1:])
    else:
        doc_indices = np.array(
            [
                i
                for i, doc_id in enumerate(shard["doc_ids"])
                if doc_id in requested_doc_ids
            ],
            np.intp,
        )
        ids = grammar.decode(offsets[doc_indices], offsets[doc_indices + 1])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": shard["part_start"]
            + shard["start_in_part"]
            + offsets[doc_indices],
            "n_tokens": token_counts[doc_indices],
            "ids": binary_array(ids, lengths_to_offsets(token_counts[doc_indices])),
        }
    )

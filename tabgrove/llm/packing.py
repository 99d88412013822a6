"""Pack tokenised documents into training sequences using first-fit decreasing bin packing."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.llm.batches import (
    binary_array,
    map_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    split_batches,
)
from tabgrove.llm.corpus import select_id_and_text
from tabgrove.llm.tokenizing import broadcast_library_encoder, append_end_id

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SEQUENCE_BITS = 32


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin it fits in. Return each item's bin index and offset within that bin.

    A tournament tree tracks the maximum free space in each range of bins, so each item takes O(log n).
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - n_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    group_bytes: int = 4 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `sequence_id` and `offset`.

    `end_id` is appended to every document, so a null or empty text produces one token. Only documents
    longer than `capacity` are split, into full-length pieces and a remainder. `ids` holds little-endian
    unsigned 32-bit integers. Rows with null or duplicate ids are packed like any other row. Other
    columns are ignored, and empty input produces no rows.

    Pieces are partitioned by a seeded hash into groups of about `group_bytes` of text. Each group is
    packed independently, so a single source or long document cannot cause task skew. Larger groups
    need less padding. Sequence ids are unique but not consecutive, and do not depend on the input
    partitioning.
    """
    texts = select_id_and_text(documents)
    get_encoder = broadcast_library_encoder(documents.sparkSession, tokenizer_file)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
    n_groups = total_bytes // group_bytes + 1

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield _pieces(
                batch["doc_id"],
                *append_end_id(*get_encoder()(batch["text"]), end_id),
                capacity,
            )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("length", "descending"),
                *((name, "ascending") for name in ("doc_id", "start", "ids")),
            ]
        )
        bins, offsets = first_fit(group["length"].to_pylist(), capacity)
        sequence_ids = (group["group"][0].as_py() << _SEQUENCE_BITS) + np.array(
            bins, np.int64
        )
        packed = group.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )
        return packed.drop_columns("group")

    piece_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids")
    pieces = map_batches(texts, tokenize_and_split, _PIECE_SCHEMA).withColumn(
        "group", F.pmod(piece_hash, F.lit(n_groups))
    )
    return pieces.groupBy("group").applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id`, with its piece `lengths` in order and `ids` padded to `capacity`."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts")
    )
    concatenated_ids = F.unhex(
        F.array_join(F.transform("parts.ids", lambda ids: F.hex(ids)), "")
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id", F.col("parts.length").alias("lengths"), padded_ids.alias("ids")
    )


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_tokens = np.diff(offsets)
    piece_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * capacity
    lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": binary_array(token_ids, lengths_to_offsets(lengths)),
        }
    )

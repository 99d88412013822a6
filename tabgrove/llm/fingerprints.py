"""Scaled MinHash (FracMinHash) fingerprints: all shingle hashes below a fixed fraction of the hash range.

A fingerprint grows with its text, and all fingerprints sample shingles by the same rule. They can
therefore be merged by set union and, unlike fixed-size sketches, can estimate the containment of a
short text in a very long one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.llm.batches import limit_arrow_batches, list_array, split_batches
from tabgrove.llm.corpus import select_id_and_text
from tabgrove.llm.shingles import deduplicate_hashes_per_text, hash_shingles

SCALE = 8
SHINGLE_WORDS = 5


def fingerprint(
    text: Column, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the text's distinct shingle hashes below 2**64 / `scale`, as an ascending array of longs.

    A short text may have no hash below the threshold. It then gets a negative fallback value derived
    from its minimum hash, so that it does not match every other short text. The fingerprint is empty
    only if the text is null or has no words. Fingerprints can only be compared or merged if they were
    computed with the same settings.
    """
    if scale < 2:
        raise ValueError("The scale must be at least 2.")
    threshold = np.uint64(2**64 // scale)

    def fingerprint_chunk(texts: pa.Array) -> pa.Array:
        hashes, offsets = hash_shingles(texts, shingle_words)
        sampled_indices = np.flatnonzero(hashes < threshold)
        sample, sample_offsets = deduplicate_hashes_per_text(
            hashes[sampled_indices], np.searchsorted(sampled_indices, offsets)
        )
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        fallback_hashes = np.minimum.reduceat(
            hashes, offsets[nonempty_rows]
        ) >> np.uint64(1) | np.uint64(2**63)
        needs_fallback = np.diff(sample_offsets)[nonempty_rows] == 0
        values = np.insert(
            sample,
            sample_offsets[nonempty_rows[needs_fallback]],
            fallback_hashes[needs_fallback],
        )
        offset_shifts = np.searchsorted(
            nonempty_rows[needs_fallback], np.arange(len(offsets))
        )
        return list_array(values.view(np.int64), sample_offsets + offset_shifts)

    @F.arrow_udf("array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = [
                fingerprint_chunk(chunk["text"])
                for chunk in split_batches([pa.record_batch({"text": texts})])
            ]
            yield pa.concat_arrays(chunks or [pa.array([], pa.list_(pa.int64()))])

    return sketch(F.coalesce(text, F.lit("")))


def fingerprint_documents(
    documents: DataFrame, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for each row, including rows with null or duplicate ids. Does not shuffle.

    Texts are read in full regardless of length, other columns are ignored, and empty input produces empty output.
    """
    limit_arrow_batches(documents.sparkSession)
    sketch = fingerprint(F.col("text"), scale, shingle_words)
    return select_id_and_text(documents).select("doc_id", sketch.alias("fingerprint"))


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of both texts' shingles."""
    merged = F.sort_array(F.array_union(left, right))
    return F.when(F.array_max(merged) >= 0, _sampled_hashes(merged)).otherwise(
        F.slice(merged, 1, 1)
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of the shingles of `query` found in `reference`; null if `query` has no sampled hashes."""
    return F.try_divide(
        F.size(F.array_intersect(_sampled_hashes(query), reference)),
        F.size(_sampled_hashes(query)),
    )


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Identical fingerprints score 1, even if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    union_size = F.size(F.array_union(left, right))
    return F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0))


def fingerprint_to_hex(sketch: Column) -> Column:
    """Format a fingerprint as comma-separated hex hashes."""
    return F.array_join(F.transform(sketch, lambda value: F.hex(value)), ",")


def _sampled_hashes(sketch: Column) -> Column:
    return F.filter(sketch, lambda value: value >= 0)

"""Prefix filtering for exact set similarity joins: similar sets share one of their rarest shingles.

If all sets sort their shingles in the same global order, two sets with an overlap of k share a
shingle that is not among the last k - 1 of either. This holds for any order; sorting frequent shingles
last keeps templates and boilerplate out of the prefixes. The two prefix lengths follow Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabgrove.llm.batches import map_batches, offsets_to_segment_ids, split_batches
from tabgrove.llm.shingles import deduplicate_hashes_per_text, hash_shingles

# Number of hash buckets for shingle counts. Only these counts are collected to the driver and sent to the tasks.
_CELLS = 2**20


def explode_prefix_shingles(
    texts: DataFrame, shingle_words: int, threshold_pct: int
) -> DataFrame:
    """Return one row per prefix shingle, with `shingle`, `is_early` and all input columns except `text`.

    Two texts with a similarity of at least `threshold_pct` percent share a prefix shingle for which
    the smaller set's row has `is_early` set.
    """
    frequencies = _count_shingle_frequencies(texts, shingle_words)
    metadata_df = texts.drop("text")

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = deduplicate_hashes_per_text(
                *hash_shingles(batch["text"], shingle_words)
            )
            row_indices, prefixes, is_early = select_prefix_shingles(
                shingles, offsets, frequencies[shingles % _CELLS], threshold_pct
            )
            rows = (
                batch.drop_columns(["text"])
                .take(row_indices)
                .append_column("is_early", pa.array(is_early))
            )
            yield rows.append_column("shingle", pa.array(prefixes.view(np.int64)))

    return map_batches(
        texts,
        explode_batches,
        f"{metadata_df.schema.toDDL()}, is_early boolean, shingle long",
    )


def select_prefix_shingles(
    shingles: np.ndarray,
    offsets: np.ndarray,
    frequencies: np.ndarray,
    threshold_pct: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, hash and `is_early` flag of each prefix shingle. Each input set must be sorted ascending.

    A set shares at least `threshold_pct` percent of its shingles with any similar set. If the other set
    is no smaller, the shared fraction is at least 2 * `threshold_pct` / (100 + `threshold_pct`), which
    gives the shorter prefix flagged by `is_early`.
    """
    set_ids = offsets_to_segment_ids(offsets)
    sorted_shingles = shingles[np.lexsort((frequencies, set_ids))]
    sizes = np.diff(offsets)[set_ids]
    suffix_lengths = offsets[1:][set_ids] - np.arange(len(shingles))
    in_prefix = 100 * suffix_lengths >= threshold_pct * sizes
    is_early = (100 + threshold_pct) * suffix_lengths >= 2 * threshold_pct * sizes
    return set_ids[in_prefix], sorted_shingles[in_prefix], is_early[in_prefix]


def _count_shingle_frequencies(texts: DataFrame, shingle_words: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_CELLS, np.int64)
        for batch in split_batches(batches):
            shingles, _ = deduplicate_hashes_per_text(
                *hash_shingles(batch["text"], shingle_words)
            )
            np.add.at(counts, (shingles % _CELLS).view(np.int64), 1)
        buckets = np.flatnonzero(counts)
        yield pa.record_batch({"cell": buckets.astype(np.int32), "n": counts[buckets]})

    totals = (
        map_batches(texts.select("text"), count_partition, "cell int, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    totals = totals.toArrow()
    frequencies = np.zeros(_CELLS, np.float32)
    frequencies[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return frequencies

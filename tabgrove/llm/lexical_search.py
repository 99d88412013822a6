"""Batched BM25 search over a full corpus, using exact integer arithmetic.

1. Mine the queries for shared term sets, as described in `query_sharing`.
2. Scan the corpus once to compute each document's length and its frequencies for the query terms.
   Multiple query blocks, each with its own graph, reuse this table without rereading the text.
3. Aggregate that table to get the corpus statistics.
4. Each task scores its own documents using the shared-set graph and emits only its top k per
   query. Postings are never shuffled, so a term found in every document does not become a hot key.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tabgrove.llm.batches import (
    WordBatch,
    split_words,
    list_array,
    map_batches,
    offsets_to_segment_ids,
    cache_per_worker,
    split_batches,
)
from tabgrove.llm.corpus import select_id_and_text, sanitize_text
from tabgrove.llm.query_sharing import SharingGraph, mine_shared_sets
from tabgrove.operators.grouping import get_top_k_per_group
from tabgrove.runtime import (
    create_local_df,
    scratch_tables,
    union_all,
    materialize_to_parquet,
)

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_RANKINGS = "item_id long, rank int, doc_id long, score long"
_HITS = pa.schema({"item_no": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})
_BEST_FIRST = [
    ("item_no", "ascending"),
    ("score", "descending"),
    ("doc_id", "ascending"),
]

# Per-query overhead in bytes, added to the text size when batching queries.
_ITEM_BYTES = 64
# Number of score accumulators a task holds in memory at a time.
_CELLS = 2**20
# Number of salt buckets used to reduce each query's per-task hits before the final top-k.
_HEATS = 32


@dataclass(frozen=True)
class SearchSettings:
    """Settings for retrieving the `top` documents by BM25, with k1 = `k1_tenths` / 10 and b = `b_percent` / 100.

    Let N be the number of documents with at least one term, n a document's length, L the total length,
    df the document frequency and tf the term frequency.
    A term contributes w * (10**9 * tf div (1000 * tf + `k1_tenths` * m)) to the score, where
    w = floor(1000 * ln((2N + 2) / (2df + 1))) and m = 100 - `b_percent` + (`b_percent` * n * N div L).

    `block_bytes` limits the query text per graph, and `scan_bytes` limits it per corpus scan. Queries
    beyond these limits use additional graphs and scans, which does not affect the results.
    """

    top: int = 10
    k1_tenths: int = 8
    b_percent: int = 75
    block_bytes: int = 2 * 2**20
    scan_bytes: int = 32 * 2**20

    def __post_init__(self):
        if self.top < 1 or self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "top must be at least 1, k1_tenths at least 0, and b_percent from 0 to 100."
            )


class _QueryBatch(NamedTuple):
    item_ids: pa.Array
    vocabulary: pa.Array
    graph: SharingGraph


def search(
    documents: DataFrame, items: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return the top-scoring documents for each query in `items` (`item_id`, `text`).

    The output columns are `item_id`, `rank` (1-based), `doc_id` and `score`.

    Terms are maximal runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Texts may be of any length. Repeated query terms count once per occurrence. Only positive scores
    are returned, so null or empty texts on either side produce no rows, as do empty inputs. Ties are
    broken by ascending `doc_id`, nulls last. Each row is treated as a separate document or query,
    regardless of its id. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents)
    query_rows = items.select(
        F.col("item_id").cast("long"), sanitize_text().alias("text")
    ).toLocalIterator()
    rankings = [
        _search_in_one_scan(texts, group, settings)
        for group in _batch_queries(query_rows, settings.scan_bytes)
    ]
    return union_all(rankings or [create_local_df(spark, [], _RANKINGS)])


def extract_terms(texts: pa.Array) -> WordBatch:
    """Tokenise a batch of texts into search terms."""
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _batch_queries(items: Iterable[Row], max_bytes: int) -> Iterator[list[Row]]:
    """Yield queries in blocks of at most `max_bytes`. An oversized query gets its own block."""
    block, block_bytes = [], 0
    for item in items:
        item_bytes = len(item.text.encode()) + _ITEM_BYTES
        if block and block_bytes + item_bytes > max_bytes:
            yield block
            block, block_bytes = [], 0
        block.append(item)
        block_bytes += item_bytes
    if block:
        yield block


def _planned(items: list[Row]) -> _QueryBatch:
    item_ids, texts = zip(*items, strict=True)
    tokens = extract_terms(pa.array(texts, pa.string()))
    encoded = tokens.values.dictionary_encode()
    term_ids = encoded.indices.to_pylist()
    term_counts = [
        Counter(term_ids[start:stop]) for start, stop in pairwise(tokens.offsets)
    ]
    graph = mine_shared_sets(term_counts, len(encoded.dictionary))
    return _QueryBatch(pa.array(item_ids, pa.int64()), encoded.dictionary, graph)


def _search_in_one_scan(
    texts: DataFrame, items: list[Row], settings: SearchSettings
) -> DataFrame:
    blocks = [_planned(block) for block in _batch_queries(items, settings.block_bytes)]
    vocabulary = pa.concat_arrays([block.vocabulary for block in blocks]).unique()
    with scratch_tables(texts.sparkSession, "search") as materialize:
        counts = materialize(_term_counts(texts, vocabulary).where(F.col("length") > 0))
        n_documents, total_length = counts.agg(F.count("*"), F.sum("length")).first()
        weights = _compute_term_weights(counts, len(vocabulary), n_documents)

        # Use decimals: with billions of documents the product can overflow a long, though the quotient cannot.
        scaled_length = F.col("length").cast("decimal(12,0)") * F.lit(
            settings.b_percent * n_documents
        ).cast("decimal(20,0)")
        length_norm = (
            100
            - settings.b_percent
            + F.call_function("div", scaled_length, F.lit(total_length or 1))
        )
        matching_docs = counts.where(F.size("terms") > 0).select(
            "doc_id", "terms", "counts", length_norm.alias("norm")
        )
        hits = union_all(
            _top_k_per_partition(
                matching_docs, block, vocabulary, weights, settings
            ).withColumn("block_no", F.lit(block_no))
            for block_no, block in enumerate(blocks)
        )
        query_keys = ["block_no", "item_no"]
        order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
        salted_hits = hits.withColumn("heat", F.pmod(F.hash("doc_id"), F.lit(_HEATS)))
        partial_top_k = get_top_k_per_group(
            salted_hits, [*query_keys, "heat"], order_by, settings.top, "heat_rank"
        )
        ranked = get_top_k_per_group(
            partial_top_k, query_keys, order_by, settings.top, "rank"
        )
        return materialize_to_parquet(
            ranked.select("item_id", "rank", "doc_id", "score"), "rankings"
        )


def _compute_term_weights(
    counts: DataFrame, n_terms: int, n_documents: int
) -> np.ndarray:
    """Compute the IDF weight of each query term. Collects at most one row per term to the driver."""
    doc_freqs = (
        counts.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .toArrow()
    )
    weights = np.zeros(n_terms, np.int64)
    for term_id, doc_freq in zip(
        doc_freqs["term"].to_pylist(), doc_freqs["count"].to_pylist(), strict=True
    ):
        weights[term_id] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    return weights


def _term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's `length` in terms, the ids of the query `terms` it contains, and their `counts`."""
    get_vocabulary = cache_per_worker(texts.sparkSession, lambda: vocabulary)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            tokens = extract_terms(batch["text"])
            term_ids = (
                pc.index_in(tokens.values, get_vocabulary()).fill_null(-1).to_numpy()
            )
            in_vocab = term_ids >= 0
            doc_term_keys, counts = np.unique(
                offsets_to_segment_ids(tokens.offsets)[in_vocab] << 32
                | term_ids[in_vocab],
                return_counts=True,
            )
            offsets = np.searchsorted(doc_term_keys >> 32, np.arange(len(batch) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "length": np.diff(tokens.offsets),
                    "terms": list_array(doc_term_keys.astype(np.int32), offsets),
                    "counts": list_array(counts.astype(np.int32), offsets),
                }
            )

    return map_batches(
        texts,
        count_terms,
        "doc_id long, length long, terms array<int>, counts array<int>",
    )


def _top_k_per_partition(
    matching_docs: DataFrame,
    block: _QueryBatch,
    vocabulary: pa.Array,
    weights: np.ndarray,
    settings: SearchSettings,
) -> DataFrame:
    """Return each partition's `top` documents for every query in a block. Term ids index into `vocabulary`."""
    get_query_state = cache_per_worker(
        matching_docs.sparkSession,
        lambda: (
            block,
            weights,
            pc.index_in(vocabulary, block.vocabulary).fill_null(-1).to_numpy(),
        ),
    )

    def score_batch(batch: pa.RecordBatch, min_scores: np.ndarray) -> pa.Table:
        queries, term_weights, block_term_ids = get_query_state()
        term_ids = batch["terms"].flatten().to_numpy()
        counts = batch["counts"].flatten().to_numpy().astype(np.int64)
        in_block = block_term_ids[term_ids] >= 0
        term_ids = term_ids[in_block]
        counts = counts[in_block]
        doc_indices = offsets_to_segment_ids(batch["terms"].offsets.to_numpy())[
            in_block
        ]
        damping = settings.k1_tenths * batch["norm"].to_numpy()[doc_indices]
        impacts = term_weights[term_ids] * (10**9 * counts // (1000 * counts + damping))
        scores = queries.graph.scores(
            block_term_ids[term_ids], doc_indices, impacts, len(batch)
        )
        item_nos, rows = np.nonzero(scores >= min_scores[:, None])
        return pa.table(
            [item_nos, batch["doc_id"].take(rows), scores[item_nos, rows]], schema=_HITS
        )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, _, graph = get_query_state()[0]
        chunk_size = max(_CELLS // (graph.n_nodes + len(item_ids)), 1)
        # Track the minimum score a document needs to enter each query's top k.
        top_hits = _HITS.empty_table()
        min_scores = np.ones(len(item_ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                top_hits = pa.concat_tables(
                    [top_hits, score_batch(batch.slice(start, chunk_size), min_scores)]
                ).sort_by(_BEST_FIRST)
                item_nos = top_hits["item_no"].to_numpy()
                ranks = np.arange(1, len(top_hits) + 1) - np.searchsorted(
                    item_nos, item_nos
                )
                min_scores[item_nos[ranks == settings.top]] = top_hits[
                    "score"
                ].to_numpy()[ranks == settings.top]
                top_hits = top_hits.filter(ranks <= settings.top)
        yield from top_hits.append_column(
            "item_id", item_ids.take(top_hits["item_no"])
        ).to_batches()

    return map_batches(
        matching_docs,
        rank_partition,
        "item_no long, doc_id long, score long, item_id long",
    )

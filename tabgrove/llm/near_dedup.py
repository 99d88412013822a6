"""Near-duplicate clustering with min-max hashing. Every edge is verified against the full shingle sets.

1. Compute LSH band keys from each document's signature. Documents with identical shingle sets are
   treated as one.
2. Merge LSH buckets that have the same minimum document id (the pivot) into one candidate group.
3. Split candidate groups into blocks of bounded size. Each task compares the sets in one block and
   emits only a spanning forest of its edges, never the candidate pairs.
4. If a multi-block group still spans several connected components, regroup its documents by the
   rare shingles that similar sets must share (prefix filtering). This loses no edges, and filters
   out documents that share only boilerplate before any text is shuffled.
5. In each new group, compare the documents outside the largest component with all the others,
   block against block. As a result, buckets need no size cap, and a large group of near duplicates
   is processed in linear time.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabgrove.llm.batches import (
    list_array,
    map_batches,
    offsets_to_segment_ids,
    split_batches,
)
from tabgrove.llm.components import connected_components
from tabgrove.llm.corpus import select_id_and_text
from tabgrove.llm.rare_shingles import explode_prefix_shingles
from tabgrove.llm.shingles import deduplicate_hashes_per_text, hash_shingles
from tabgrove.models.draws import mix64
from tabgrove.operators.grouping import salted_join
from tabgrove.runtime import broadcast_if_small, scratch_tables, materialize_to_parquet

# Per-document overhead added to its shingle count; this limits the number of documents per block.
_DOCUMENT_WEIGHT = 250
_SHINGLES_PER_STEP = 1024
# Shingles found in more documents than this are counted by matrix multiplication, the rest pairwise.
_FEW_OWNERS = 12
_BUCKET_SALTS = 64
# A text needed by more blocks of a candidate group than this is replicated by multiple tasks.
_BLOCKS_PER_LANE = 64


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Settings for near-duplicate detection.

    Two documents match if their shingle sets satisfy 100 * intersection >= `percent` * union.

    A pair with Jaccard similarity s shares no band with probability at most (1 - s**`rows`)**`bands`.
    With the defaults, that is 8e-5 at 0.8, 2e-7 at 0.85 and 5e-12 at 0.9. Half of the bands use minima
    and half use maxima, so `bands` must be even. `block_weight` limits the shingles per block.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 7
    seed: int = 0
    block_weight: int = 200_000

    def __post_init__(self):
        if self.bands % 2:
            raise ValueError("The number of bands must be even.")


def min_max_signatures(
    shingles: np.ndarray, offsets: np.ndarray, permutations: int, seed: int
) -> np.ndarray:
    """Compute each set's signature: its minimum under each permutation, followed by its maximum under each.

    The probability that two sets agree at a given position equals their Jaccard similarity.
    """
    coefficients = mix64(
        np.arange(1, 2 * permutations + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ).astype(np.uint32)
    multipliers = (coefficients[:permutations] | 1)[:, None]
    increments = coefficients[permutations:, None]
    hashes = shingles.astype(np.uint32)
    signatures = np.zeros((len(offsets) - 1, 2, permutations), np.uint32)
    signatures[:, 0] = np.iinfo(np.uint32).max
    for (minima, maxima), start, stop in zip(
        signatures, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
    ):
        for chunk_start in range(start, stop, _SHINGLES_PER_STEP):
            permuted = (
                multipliers
                * hashes[chunk_start : min(chunk_start + _SHINGLES_PER_STEP, stop)]
            )
            permuted += increments
            np.minimum(minima, permuted.min(axis=1), out=minima)
            np.maximum(maxima, permuted.max(axis=1), out=maxima)
    return signatures.reshape(len(signatures), 2 * permutations)


def near_duplicate_classes(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    The output columns are `doc_id`, `n_shingles`, `component_id` (the cluster's minimum id) and `kept`.

    Texts with no words never match. Rows with a null id never match either; they are kept and have a
    null component. Rows with the same id are treated as one document, with the matches of all its texts.
    Texts are compared without truncation, other columns are ignored, and empty input produces no rows.
    """
    texts = select_id_and_text(documents)
    with scratch_tables(documents.sparkSession, "near-dedup") as materialize:
        signatures = materialize(_compute_signatures(texts, settings))
        eligible = signatures.where(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        agg_exprs = [
            F.min("doc_id").alias("parent"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands")),
        ]
        distinct_sets = materialize(eligible.groupBy("digest").agg(*agg_exprs))
        digests = eligible.select("digest", "doc_id")
        canonical_ids = distinct_sets.select("digest", "parent")
        exact_edges = salted_join(digests, canonical_ids, ["digest"], ["doc_id"])
        exact_edges = exact_edges.where(F.col("doc_id") != F.col("parent")).select(
            F.col("doc_id").alias("node"), "parent"
        )

        members = materialize(_build_candidate_groups(distinct_sets, settings))
        candidates = materialize(
            texts.join(
                broadcast_if_small(members.select("doc_id").distinct()),
                "doc_id",
                "semi",
            )
        )
        components = connected_components(
            materialize(
                _confirmed(_assign_blocks(members), candidates, settings)
            ).union(exact_edges),
            materialize,
        )
        unresolved = materialize(_find_unresolved_members(members, components))
        if not unresolved.isEmpty():
            unresolved_texts = materialize(
                candidates.join(broadcast_if_small(unresolved), "doc_id")
            )
            blocks = materialize(
                _assign_cross_component_blocks(
                    _prefix_filter_candidates(unresolved_texts, settings, materialize),
                    settings,
                )
            )
            edges = materialize(_confirmed(blocks, unresolved_texts, settings))
            if not edges.isEmpty():
                components = connected_components(edges.union(components), materialize)

        joined = signatures.join(
            components, signatures.doc_id == components.node, "left"
        )
        component_id = F.coalesce("parent", "doc_id").alias("component_id")
        clusters = joined.select(
            "doc_id", "n_shingles", component_id, F.col("parent").isNull().alias("kept")
        )
        return materialize_to_parquet(clusters, "near-duplicate-classes")


def drop_near_duplicates(
    documents: DataFrame, settings: NearDuplicateSettings = NearDuplicateSettings()
) -> DataFrame:
    """Deduplicate documents, keeping the rows with the minimum id in each cluster and all their columns."""
    duplicate_ids = (
        near_duplicate_classes(documents, settings)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    return documents.join(broadcast_if_small(duplicate_ids), "doc_id", "anti").select(
        documents["*"]
    )


def _compute_signatures(texts: DataFrame, settings: NearDuplicateSettings) -> DataFrame:
    """Compute each row's distinct shingle count, a 128-bit digest of its shingle set, and its band keys."""
    signature_length = settings.bands * settings.rows
    multipliers = mix64(
        np.arange(1, signature_length + 1, dtype=np.uint64)
    ) | np.uint64(1)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = deduplicate_hashes_per_text(
                *hash_shingles(batch["text"], settings.shingle_words)
            )
            signatures = min_max_signatures(
                shingles, offsets, signature_length // 2, settings.seed
            )
            band_keys = (
                (signatures * multipliers)
                .reshape(-1, settings.rows)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(shingle_set)
                        for shingle_set in np.split(shingles, offsets[1:-1])
                    ],
                    "bands": list_array(
                        band_keys, np.arange(len(batch) + 1) * settings.bands
                    ),
                }
            )

    return map_batches(
        texts,
        hash_batches,
        "doc_id long, n_shingles long, digest binary, bands array<long>",
    )


def _build_candidate_groups(
    distinct_sets: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return one row per group member, pivot included: `pivot`, `doc_id`, `weight` and the number of `blocks`."""
    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    entries = distinct_sets.select(
        F.explode("bands").alias("bucket"), F.col("parent").alias("doc_id"), weight
    )
    members = _group_buckets_by_pivot(
        entries, F.max("doc_id") > F.min("doc_id"), ["weight"]
    )
    block_counts = members.groupBy("pivot").agg(
        _n_blocks(F.sum("weight"), settings).alias("blocks")
    )
    return salted_join(members, block_counts, ["pivot"], ["doc_id"])


def _group_buckets_by_pivot(
    entries: DataFrame, bucket_filter: Column, extra_cols: list[str]
) -> DataFrame:
    """Key each bucket passing `bucket_filter` by its minimum `doc_id` (`pivot`), merging buckets with the same pivot."""
    # Buckets far outnumber documents, so encode the salts used by each bucket as a single bitmask.
    entries = entries.withColumn("salt", F.pmod(F.hash("doc_id"), F.lit(_BUCKET_SALTS)))
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("salt"))
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"),
        bucket_filter.alias("wanted"),
        salt_mask.alias("salts"),
    )
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_BUCKET_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    selected_buckets = buckets.where("wanted").select(
        "bucket", "pivot", F.explode(used_salts).alias("salt")
    )
    return (
        entries.join(selected_buckets.hint("shuffle_hash"), ["bucket", "salt"])
        .select("pivot", "doc_id", *extra_cols)
        .distinct()
    )


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return `doc_id`, `weight` and `component` for members of multi-block groups that span multiple components."""
    multi_block = members.where(F.col("blocks") > 1).join(
        components, members.doc_id == components.node, "left"
    )
    multi_block = multi_block.select(
        "pivot", "doc_id", "weight", F.coalesce("parent", "doc_id").alias("component")
    )
    unresolved_groups = (
        multi_block.groupBy("pivot")
        .agg(_has_multiple_components().alias("divided"))
        .where("divided")
    )
    by_document = salted_join(
        multi_block, unresolved_groups, ["pivot"], ["doc_id"]
    ).groupBy("doc_id", "component")
    return by_document.agg(F.max("weight").alias("weight"))


def _prefix_filter_candidates(
    texts: DataFrame,
    settings: NearDuplicateSettings,
    keep: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Build candidate groups such that any two similar texts from different components share a group."""
    entries = keep(
        explode_prefix_shingles(texts, settings.shingle_words, settings.percent)
    )
    entries = entries.withColumnRenamed("shingle", "bucket")
    return keep(
        _group_buckets_by_pivot(
            entries,
            F.bool_or("is_early") & _has_multiple_components(),
            ["weight", "component"],
        )
    )


def _has_multiple_components() -> Column:
    return F.max("component") > F.min("component")


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash each group member to one block, and replicate the pivot to every block in its group."""
    hashed_block = F.array(F.pmod(F.xxhash64("pivot", "doc_id"), F.col("blocks")))
    blocks = F.when(
        F.col("doc_id") == F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(hashed_block)
    return members.select(
        "pivot", "doc_id", F.posexplode(blocks).alias("turn", "block")
    )


def _assign_cross_component_blocks(
    members: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Assign blocks so that any two group members share one, unless both are in the group's largest component."""
    component_weights = members.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    split_plans = component_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "component")).component.alias("core"),
        _n_blocks(F.max("weight"), settings).alias("core_parts"),
        _n_blocks(F.sum("weight") - F.max("weight"), settings).alias("other_parts"),
    )
    joined = salted_join(
        members, split_plans.where(F.col("other_parts") > 0), ["pivot"], ["doc_id"]
    )
    in_core = F.col("component") == F.col("core")
    doc_hash = F.xxhash64("doc_id")
    n_other_parts = F.col("other_parts")
    n_parts = n_other_parts + F.col("core_parts")
    part_id = F.when(
        in_core, n_other_parts + F.pmod(doc_hash, F.col("core_parts"))
    ).otherwise(F.pmod(doc_hash, n_other_parts))
    paired_ids = F.array_remove(
        F.sequence(F.lit(0), F.when(in_core, n_other_parts).otherwise(n_parts) - 1),
        part_id,
    )
    blocks = F.transform(
        paired_ids,
        lambda paired_id: F.least(part_id, paired_id) * n_parts
        + F.greatest(part_id, paired_id),
    )
    return joined.select("pivot", "doc_id", F.posexplode(blocks).alias("turn", "block"))


def _n_blocks(weight: Column, settings: NearDuplicateSettings) -> Column:
    return F.ceil(weight / settings.block_weight)


def _confirmed(
    blocks: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Verify the candidates in each block and return a spanning forest of the matches as (`node`, `parent`) edges.

    `turn` is the block's index among those that need the same document within a candidate group.
    """

    def build_spanning_forest(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        doc_ids = block["doc_id"].to_numpy()
        shingles, offsets = deduplicate_hashes_per_text(
            *hash_shingles(block["text"].combine_chunks(), settings.shingle_words)
        )
        intersections = _intersection_sizes(shingles, offsets)
        sizes = np.diff(offsets)
        adjacency = (
            100 * intersections
            >= settings.percent * (sizes[:, None] + sizes - intersections)
        ) & (intersections > 0)
        parents = doc_ids[_label_components(adjacency)]
        return pa.table(
            {"node": doc_ids[doc_ids != parents], "parent": parents[doc_ids != parents]}
        )

    fanout_shard = F.floor(F.col("turn") / _BLOCKS_PER_LANE).alias("lane")
    assignments = blocks.groupBy("doc_id", fanout_shard).agg(
        F.collect_list(F.struct("pivot", "block")).alias("places")
    )
    first_shard, extra_shards = (
        texts.join(assignments.where(condition), "doc_id")
        for condition in ("lane = 0", "lane > 0")
    )
    block_texts = first_shard.union(extra_shards.repartition("doc_id", "lane")).select(
        "doc_id", "text", F.inline("places")
    )
    return block_texts.groupBy("pivot", "block").applyInArrow(
        build_spanning_forest, "node long, parent long"
    )


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise shingle set intersection sizes. The diagonal is not meaningful."""
    n = len(offsets) - 1
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    rows = offsets_to_segment_ids(offsets)[order]
    columns = np.cumsum(np.append(False, sorted_shingles[1:] != sorted_shingles[:-1]))[
        : len(sorted_shingles)
    ]
    is_dense_column = np.bincount(columns) > _FEW_OWNERS
    is_dense_entry = is_dense_column[columns]
    intersections = np.zeros((n, n), np.int64)
    sparse_columns = columns[~is_dense_entry]
    sparse_rows = rows[~is_dense_entry]
    for lag in range(1, min(n, _FEW_OWNERS)):
        matches = np.flatnonzero(sparse_columns[lag:] == sparse_columns[:-lag])
        np.add.at(intersections, (sparse_rows[matches], sparse_rows[matches + lag]), 1)
    intersections += intersections.T.copy()
    dense_columns = (np.cumsum(is_dense_column) - 1)[columns[is_dense_entry]]
    dense_rows = rows[is_dense_entry]
    for first_column in range(0, is_dense_column.sum(), _SHINGLES_PER_STEP):
        start, stop = np.searchsorted(
            dense_columns, [first_column, first_column + _SHINGLES_PER_STEP]
        )
        incidence = np.zeros(
            (n, dense_columns[stop - 1] - first_column + 1), np.float32
        )
        incidence[dense_rows[start:stop], dense_columns[start:stop] - first_column] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if labels[root] == root else []
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels > root))
            labels[frontier] = root
    return labels

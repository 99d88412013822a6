import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabgrove.llm import near_dedup, queries
from tabgrove.llm.components import connected_components
from tabgrove.llm.near_dedup import (
    NearDuplicateSettings,
    drop_near_duplicates,
    min_max_signatures,
    near_duplicate_classes,
)
from tabgrove.llm.rare_shingles import select_prefix_shingles
from tabgrove.runtime import scratch_tables
from tests.llm import corpora


def deduplicate_brute_force(rows, shingle_size):
    def get_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, 1))
            if words
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    component = {doc_id: doc_id for doc_id, _ in rows}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [(i, s) for i, s in shingle_sets if i is not None and s], 2
    ):
        n_shared = len(set_a & set_b)
        if (
            100 * n_shared >= 80 * (len(set_a) + len(set_b) - n_shared)
            and component[id_a] != component[id_b]
        ):
            low, high = sorted((component[id_a], component[id_b]))
            component = {
                doc_id: low if value == high else value
                for doc_id, value in component.items()
            }
    return Counter(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_near_duplicate_rows():
    """Build near-duplicate test rows.

    Covers edits above and below the similarity threshold, a chain of overlapping texts, a shared passage,
    and pairs exactly at the threshold.
    """
    base_text = corpora.generate_text(10, 100)
    words = corpora.generate_text(11, 400).split()
    texts = [apply_random_edits(base_text, seed, 3 + seed % 6) for seed in range(70)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{corpora.generate_text(12, 80)} {corpora.generate_text(100 + seed, 8 + seed % 9)}"
        for seed in range(50)
    ]
    texts += [
        "a b c d e",
        "A b c d e f",
        "p q r s",
        "p q r s t",
        "É",
        "é",
        "x",
        "x x",
        "x  X\tx",
    ]
    random.Random(0).shuffle(texts)
    return corpora.make_edge_case_rows() + list(enumerate(texts, 100))


@pytest.mark.parametrize("block_weight", [200_000, 3_000])
def test_clusters_match_brute_force_regardless_of_block_size(
    spark, monkeypatch, block_weight
):
    monkeypatch.setattr(near_dedup, "_BLOCKS_PER_LANE", 2)
    rows = make_near_duplicate_rows()
    config = NearDuplicateSettings(shingle_words=2, block_weight=block_weight)
    result_df = near_duplicate_classes(corpora.documents(spark, rows), config)
    assert Counter(map(tuple, result_df.collect())) == deduplicate_brute_force(rows, 2)


def test_query_matches_brute_force(spark, small_dir, tmp_path):
    long_text = corpora.generate_text(13, 150_000)
    rows = [
        *make_near_duplicate_rows(),
        (60, long_text),
        (61, apply_random_edits(long_text, 0, 5_000)),
    ]
    rows += [
        (doc_id + 1000, text) for doc_id, text in corpora.read_document_rows(small_dir)
    ]
    result_df = queries.near_duplicates(spark, corpora.write_data_dir(tmp_path, rows))
    assert Counter(map(tuple, result_df.collect())) == deduplicate_brute_force(rows, 2)


def test_shared_template_does_not_trigger_pairwise_block_comparison(spark, monkeypatch):
    candidate_counts = []
    original_confirm = near_dedup._confirmed
    monkeypatch.setattr(
        near_dedup,
        "_confirmed",
        lambda *args: candidate_counts.append(args[0].count())
        or original_confirm(*args),
    )
    texts = [
        f"{corpora.generate_text(12, 80)} {corpora.generate_text(100 + seed, 20)}"
        for seed in range(3_000)
    ]
    rows = list(enumerate(texts + [f"{text} more" for text in texts[-100:]]))
    config = NearDuplicateSettings(shingle_words=2, block_weight=20_000)
    dropped = (
        near_duplicate_classes(corpora.documents(spark, rows), config)
        .where("NOT kept")
        .collect()
    )
    assert sorted((row.doc_id, row.component_id) for row in dropped) == [
        (n, n - 100) for n in range(3_000, 3_100)
    ]
    assert candidate_counts[0] < 15 * len(rows) and candidate_counts[1] < 300


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 30), st.integers(0, 6), st.integers(0, 6), st.randoms())
def test_similar_sets_share_shingle_in_early_prefix_of_smaller_set(
    n_shared, n_unique, n_extra, rng
):
    smaller = np.arange(n_unique + n_shared)
    larger = np.arange(n_unique, n_unique + n_shared + n_unique + n_extra)
    jaccard_percent = 100 * n_shared // (n_shared + 2 * n_unique + n_extra)
    shingles = np.append(smaller, larger)
    offsets = np.array([0, len(smaller), len(smaller) + len(larger)])
    worst_case_freqs = np.bincount(shingles)
    random_freqs = np.array([rng.randint(0, 3) for _ in range(60)])
    for frequencies in (worst_case_freqs, random_freqs):
        set_indices, prefixes, is_early = select_prefix_shingles(
            shingles, offsets, frequencies[shingles], jaccard_percent
        )
        assert set(prefixes[(set_indices == 0) & is_early]) & set(
            prefixes[set_indices == 1]
        )


def test_keeps_one_document_per_cluster_on_real_corpus(spark, small_dir, as_if_large):
    rows = corpora.read_document_rows(small_dir)
    df = corpora.documents(spark, rows)
    deduped_df = drop_near_duplicates(df)
    expected = [
        doc_id for doc_id, _, _, is_kept in deduplicate_brute_force(rows, 5) if is_kept
    ]
    assert deduped_df.columns == df.columns and len(expected) < len(rows)
    assert sorted(row.doc_id for row in deduped_df.collect()) == expected


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**63, 2_000).astype(np.uint64)
    signature_a, signature_b = min_max_signatures(
        np.append(hashes[:1_600], hashes[400:]), np.array([0, 1_600, 3_200]), 2_000, 0
    )
    assert (signature_a == signature_b).reshape(2, -1).mean(axis=1) == pytest.approx(
        [0.6, 0.6], abs=0.04
    )


def test_connected_components_converges_quickly_on_shuffled_path_graph(spark):
    path = random.Random(1).sample(range(200), 200)
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(path, path[1:])],
        "node long, parent long",
    )
    materialize_calls = []
    with scratch_tables(spark, "test") as materialize:
        actual = connected_components(
            edges_df, lambda df: materialize_calls.append(1) or materialize(df)
        ).collect()
    assert (
        sorted(map(tuple, actual)) == [(node, 0) for node in range(1, 200)]
        and len(materialize_calls) <= 16
    )

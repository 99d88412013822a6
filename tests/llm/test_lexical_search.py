import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabgrove.llm import lexical_search, queries, queries_sql
from tabgrove.llm.lexical_search import SearchSettings, search
from tabgrove.llm.query_sharing import mine_shared_sets
from tests.llm import corpora
from tests.sql import assert_matches_sql, assert_same_rows


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def rank_brute_force(
    rows: list[tuple], items: list[tuple], config: SearchSettings
) -> list[tuple]:
    documents = [
        (doc_id, Counter(terms))
        for doc_id, text in rows
        if (terms := tokenize_terms(text))
    ]
    n_docs = len(documents)
    total_terms = sum(counts.total() for _, counts in documents)
    doc_freqs = Counter(term for _, counts in documents for term in counts)
    results = []

    def bm25_score(terms: list[bytes], counts: Counter) -> int:
        length_norm = (
            100
            - config.b_percent
            + config.b_percent * counts.total() * n_docs // total_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * counts[term]
                // (1000 * counts[term] + config.k1_tenths * length_norm)
            )
            for term in terms
            if term in counts
        )

    for item_id, text in items:
        scores = [
            (doc_id, bm25_score(tokenize_terms(text), counts))
            for doc_id, counts in documents
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[: config.top], start=1)
            if hit[1] > 0
        ]
    return results


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(1, 2), max_size=12), max_size=12
    )
)
def test_graph_scores_equal_weighted_sum_of_term_impacts(query_term_counts):
    impacts = np.random.default_rng(0).integers(0, 10**12, (12, 3))
    terms, documents = np.nonzero(impacts)
    scores = mine_shared_sets(query_term_counts, 12).scores(
        terms, documents, impacts[terms, documents], 3
    )
    for query, row in zip(query_term_counts, scores, strict=True):
        assert (
            row == sum(count * impacts[term] for term, count in query.items())
        ).all()


def test_shared_template_terms_are_summed_once():
    template = dict.fromkeys(range(30), 1)
    topic = dict.fromkeys(range(30, 40), 1)
    query_term_counts = [
        template | (topic if i % 2 else {}) | {40 + i: 1} for i in range(50)
    ]
    graph = mine_shared_sets(query_term_counts, 90)
    assert (graph.n_leaves, graph.n_nodes) == (52, 53)
    assert set(np.diff(graph.offsets)) == {2}


@pytest.mark.parametrize(
    "chosen",
    [
        SearchSettings(),
        SearchSettings(top=3, k1_tenths=12, b_percent=100, block_bytes=1_500),
    ],
    ids=str,
)
def test_rankings_match_brute_force(spark, monkeypatch, chosen):
    monkeypatch.setattr(lexical_search, "_CELLS", 500)
    rng = random.Random(0)
    words = [*"the of And cat DOG é É 42".split(), "naïve-日本", "a_b"]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randint(1, 9))))
        for doc_id in range(400, 100, -1)
    ]
    rows += [
        *corpora.make_edge_case_rows(),
        *((doc_id, "tied copy") for doc_id in (None, *range(530, 500, -1), 501)),
    ]
    items = [
        (item_id, " ".join(rng.choices(words, k=rng.randint(1, 7))))
        for item_id in range(25)
    ]
    items += [
        (30, None),
        (31, "?!"),
        (32, "absent"),
        (33, "tied"),
        (33, "least MOST"),
        (None, corpora.generate_text(4, 30)),
    ]
    items_df = corpora.documents(spark, items).withColumnRenamed("doc_id", "item_id")
    result_df = search(corpora.documents(spark, rows), items_df, chosen)
    assert_same_rows(result_df.collect(), rank_brute_force(rows, items, chosen))


@pytest.mark.parametrize(("scan_bytes", "n_scans"), [(10_000, 1), (400, 2)])
def test_query_blocks_share_corpus_scans(spark, monkeypatch, scan_bytes, n_scans):
    scan_calls = []
    plan_calls = []
    original_term_counts = lexical_search._term_counts
    original_plan = lexical_search._planned
    monkeypatch.setattr(
        lexical_search,
        "_term_counts",
        lambda *args: scan_calls.append(1) or original_term_counts(*args),
    )
    monkeypatch.setattr(
        lexical_search,
        "_planned",
        lambda block: plan_calls.append(1) or original_plan(block),
    )
    rows = [
        (doc_id, f"all w{doc_id % 7} w{doc_id % 5} w{doc_id % 9}")
        for doc_id in range(80)
    ]
    items = [
        *((item_id, f"w{item_id} all w{item_id + 1}") for item_id in range(8)),
        (8, "absent"),
        (9, None),
    ]
    config = SearchSettings(block_bytes=150, scan_bytes=scan_bytes)
    items_df = corpora.documents(spark, items).withColumnRenamed("doc_id", "item_id")
    result_df = search(corpora.documents(spark, rows), items_df, config)
    assert_same_rows(result_df.collect(), rank_brute_force(rows, items, config))
    assert len(scan_calls) == n_scans and len(plan_calls) >= 5


def test_search_matches_sql_on_real_corpus(spark, medium_dir):
    assert_matches_sql(
        queries.benchmark_search(spark, medium_dir),
        medium_dir,
        queries_sql.BENCHMARK_SEARCH_SQL,
    )


def test_search_matches_sql_on_edge_cases_and_long_texts(spark, tmp_path):
    rows = [
        *corpora.make_edge_case_rows(),
        (60, corpora.generate_text(5, 150_000) + " needle"),
    ]
    data_dir = corpora.write_data_dir(tmp_path, rows, items=[*rows, (61, "needle")])
    assert_matches_sql(
        queries.benchmark_search(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_SEARCH_SQL,
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [
        ([], [(1, "word")]),
        ([(1, "word")], []),
        ([(1, "word")], [(1, "")]),
        ([(1, None)], [(1, "a")]),
    ],
)
def test_empty_inputs_return_no_rows_with_expected_schema(spark, tmp_path, rows, items):
    result_df = queries.benchmark_search(
        spark, corpora.write_data_dir(tmp_path, rows, items=items)
    )
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]

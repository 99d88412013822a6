"""The insults and credentials in this file are synthetic test data."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabgrove.llm import queries
from tabgrove.llm.corpus import read_documents
from tabgrove.runtime import get_shared_dir, materialize_to_parquet
from tests.llm import corpora

QUERIES = [
    queries.secret_report,
    queries.exact_copies,
    queries.token_file_round_trip,
    queries.bpe_round_trip,
    queries.packed_pieces,
    queries.unigram_token_counts,
    queries.near_duplicates,
    queries.toxicity_scores,
    queries.mixture_shards,
    queries.sentence_piece_round_trip,
    queries.filter_interactions,
    queries.benchmark_search,
]


def test_each_stage_affects_only_targeted_documents(spark, medium_dir, tmp_path):
    clean_text = corpora.generate_text(20, 80)
    long_text = corpora.generate_text(21, 300)
    injected_rows = [
        (100, f"{clean_text} idiot moron you stupid clown"),
        (101, clean_text),
        (102, clean_text.upper()),
    ]
    injected_rows += [
        (103, long_text),
        (104, f"{long_text} more"),
        (105, "the password = hunter2hunter2 is old"),
    ]
    docs_df = read_documents(
        spark,
        corpora.write_data_dir(tmp_path, corpora.make_edge_case_rows() + injected_rows),
    )
    columns, dropped_ids = docs_df.columns, {}
    *filter_stages, (_, pack_stage) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize_to_parquet(
            stage(spark, docs_df, medium_dir), name
        )
        assert docs_df.columns == columns
        dropped_ids[name] = sorted(
            (
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            ),
            key=str,
        )
    assert dropped_ids == {
        "toxicity": [100],
        "exact_dedup": [0, 101, 50, None],
        "near_dedup": [104],
        "secret_scan": [],
    }
    assert docs_df.where("doc_id = 105").select("text", "n_chars").first() == (
        "the password = <SECRET> is old",
        30,
    )
    assert (
        pack_stage(spark, docs_df, medium_dir).where("start = 0").count()
        == docs_df.count()
    )


def test_run_packs_most_documents_and_cleans_up_intermediate_tables(spark, small_dir):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_files = set(shared_dir.rglob("*.parquet"))
    packed_df = corpus_pipeline.run(spark, small_dir)
    retained_count = packed_df.select("doc_id").distinct().count()
    assert (
        0.7
        < retained_count / pq.read_metadata(f"{small_dir}/documents.parquet").num_rows
        < 0.95
    )
    assert set(shared_dir.rglob("*.parquet")) - existing_files == {
        Path(urlparse(file).path) for file in packed_df.inputFiles()
    }


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, corpora.write_data_dir(tmp_path, [])).collect() == []

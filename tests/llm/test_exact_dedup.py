from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabgrove.llm import queries, queries_sql
from tabgrove.llm.exact_dedup import (
    ExactDeduplicator,
    deduplicate_files,
    drop_exact_duplicates,
)
from tabgrove.runtime import materialize_to_parquet
from tests.llm import corpora


def verdicts(job):
    return sorted(
        map(
            tuple,
            job.verdicts().select("doc_id", "keep_id", "group_size", "kept").collect(),
        )
    )


def test_query_matches_sql(spark, small_dir, tmp_path):
    duplicates = [
        (70, "Éa"),
        (71, "ÉA"),
        (72, "éa"),
        (None, "ÉA"),
        *((doc_id, "hot") for doc_id in range(100, 400)),
    ]
    rows = (
        corpora.make_edge_case_rows()
        + duplicates
        + [
            (doc_id + 1000, text)
            for doc_id, text in corpora.read_document_rows(small_dir)
        ]
    )
    data_dir = corpora.write_data_dir(tmp_path, rows)
    conn = duckdb.connect()
    conn.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{data_dir}/documents.parquet')"
    )
    expected = conn.sql(queries_sql.EXACT_DUPLICATES_SQL).fetchall()
    assert Counter(
        map(tuple, queries.exact_copies(spark, data_dir).collect())
    ) == Counter(expected)


def test_state_persists_across_restarts_and_highest_id_is_kept(spark, tmp_path):
    source = tmp_path / "source"
    job_dir = str(tmp_path / "job")
    source.mkdir()
    pq.write_table(
        corpora.to_documents_table([(1, "a"), (5, "b"), (2, "c")]),
        source / "first.parquet",
    )
    assert verdicts(deduplicate_files(spark, str(source), job_dir)) == [
        (1, 1, 1, True),
        (2, 2, 1, True),
        (5, 5, 1, True),
    ]
    pq.write_table(
        corpora.to_documents_table([(9, "A"), (3, "B")]), source / "second.parquet"
    )
    job = deduplicate_files(spark, str(source), job_dir)
    assert verdicts(job) == [
        (1, 9, 2, False),
        (2, 2, 1, True),
        (3, 5, 2, False),
        (5, 5, 2, True),
        (9, 9, 2, True),
    ]

    state_df = spark.read.format("statestore").load(f"{job_dir}/checkpoints/holders")
    assert state_df.count() == 3 and "text" not in state_df.schema.simpleString()

    pq.write_table(corpora.to_documents_table([(9, "A")]), source / "second.parquet")
    with pytest.raises(RuntimeError, match="no longer"):
        job.verdicts()


def test_hash_collisions_do_not_drop_distinct_documents(spark, tmp_path, as_if_large):
    rows = [
        (1, "ab"),
        (2, "cd"),
        (3, "AB"),
        (4, "ef"),
        (5, "xyz"),
        (6, "xyz"),
        (7, "z"),
    ]
    source = f"{corpora.write_data_dir(tmp_path, rows)}/documents.parquet"
    job = ExactDeduplicator(
        spark,
        source,
        str(tmp_path / "job"),
        digest=lambda text: F.length(text).cast("string"),
    )
    job.catch_up()
    assert [row[1:3] for row in verdicts(job)] == [
        (3, 2),
        (2, 1),
        (3, 2),
        (4, 1),
        (6, 2),
        (6, 2),
        (7, 1),
    ]


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(spark):
    df = corpora.documents(
        spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (2, None), (3, "")]
    )
    deduped_df = drop_exact_duplicates(df)
    assert deduped_df.columns == df.columns
    assert Counter(
        (row.doc_id, row.text, row.file) for row in deduped_df.collect()
    ) == Counter([(1, "a", "extra"), (None, "b", "extra"), (3, "", "extra")])


def test_detects_cross_batch_collision_by_fetching_only_new_hash_matches(
    spark, tmp_path, monkeypatch
):
    fetched_texts = []
    original_fetch = ExactDeduplicator._fetched
    source = tmp_path / "source"
    source.mkdir()

    def spy_fetch(job, requested_df):
        fetched_texts.append(
            sorted(row.text for row in original_fetch(job, requested_df).collect())
        )
        return original_fetch(job, requested_df)

    monkeypatch.setattr(ExactDeduplicator, "_fetched", spy_fetch)
    for name, rows in {
        "b": [(1, "ab"), (2, "AB"), (3, "old"), (4, "old")],
        "a": [(0, "cd"), (9, "alone")],
    }.items():
        pq.write_table(corpora.to_documents_table(rows), source / f"{name}.parquet")
        job = ExactDeduplicator(
            spark,
            str(source),
            str(tmp_path / "job"),
            digest=lambda text: F.hex(F.length(text)),
        )
        job.catch_up()
    assert fetched_texts == [["ab", "ab", "old", "old"], ["ab", "cd"]]
    assert [row[:2] for row in verdicts(job)] == [
        (0, 0),
        (1, 2),
        (2, 2),
        (3, 4),
        (4, 4),
        (9, 9),
    ]


def test_reads_partitioned_path_with_comma_and_ignores_files_added_later(
    spark, tmp_path
):
    source = str(tmp_path / "web,books")
    df = corpora.documents(
        spark, [(doc_id, f"text {doc_id % 10}") for doc_id in range(30)]
    )
    df.write.partitionBy("source").parquet(source)
    job = deduplicate_files(spark, source)
    corpora.documents(spark, [(99, "text 1")]).write.partitionBy("source").mode(
        "append"
    ).parquet(source)
    deduped_df = job.kept_documents().select(*(f"`{name}`" for name in df.columns))
    assert sorted(deduped_df.collect()) == sorted(df.where("doc_id >= 20").collect())


def test_reuses_materialized_files_unless_input_is_filtered(spark):
    materialized_df = materialize_to_parquet(
        corpora.documents(spark, [(1, "a"), (2, "A"), (3, "a")]), "stored"
    )
    full_df = drop_exact_duplicates(materialized_df)
    filtered_df = drop_exact_duplicates(materialized_df.where("doc_id < 3"))
    assert set(full_df.inputFiles()) == set(materialized_df.inputFiles())
    assert [[row.doc_id for row in df.collect()] for df in (full_df, filtered_df)] == [
        [3],
        [2],
    ]


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path):
    source = tmp_path / "source"
    job_dir = tmp_path / "job"
    source.mkdir()
    pq.write_table(
        corpora.to_documents_table([(1, "a"), (2, "a")]), source / "first.parquet"
    )
    deduplicate_files(spark, str(source), str(job_dir))
    for commit_file in (job_dir / "checkpoints/holders/commits").iterdir():
        commit_file.unlink()
    pq.write_table(corpora.to_documents_table([(0, "A")]), source / "second.parquet")
    job = deduplicate_files(spark, str(source), str(job_dir))
    assert verdicts(job) == [(0, 2, 3, False), (1, 2, 3, False), (2, 2, 3, True)]


def test_state_stores_are_closed_after_run(spark, tmp_path):
    state_store = spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore
    state_store.stop()
    source = str(tmp_path / "documents")
    spark.createDataFrame(
        [(1, "a"), (2, "A"), (3, "b")], "doc_id long, text string"
    ).write.parquet(source)
    job = deduplicate_files(spark, source)
    assert not state_store.isMaintenanceRunning()
    assert sorted(row.doc_id for row in job.kept_documents().collect()) == [2, 3]

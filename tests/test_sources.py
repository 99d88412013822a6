"""Tests for CSV ingestion and persisted tables."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tabgrove import runtime
from tabgrove.census import CENSUS_ROLES, CSV_HEADER, CSV_TYPES, HIGH_INCOME
from tabgrove.functions.values import timestamp_ntz_literal
from tabgrove.plans import preparation_sql, serving, serving_sql, steps
from tabgrove.plans.inputs import load_stored_forest
from tabgrove.sources import csv
from tabgrove.sources.forms import CurrentScores, RecordTable
from tabgrove.sources.quarantine import CsvLoader
from tabgrove.sources.tables import read_table
from tabgrove.sources.upserts import UpsertTable
from tabgrove.sources.versions import SnapshotTable, VersionedFolder
from tests import awkward
from tests.sql import assert_matches_sql, assert_same_rows, query_rows


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    uneven_lines = [f"{n},{'x' * (n % 40)}" if n % 50 else "" for n in range(3000)]
    files = {"long.csv": ["a,b.c", *uneven_lines], "short.csv": ["a,b.c"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = csv.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        [(row.file_id.rsplit("/")[-1], row.line_no, row.line) for row in rows], expected
    )


def test_files_must_have_matching_headers(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a,b.c\n1,2\n")
    (tmp_path / "quoted.csv").write_text('\ufeff"a","b.c"\n3,4\n', encoding="utf-8")
    assert csv.get_common_header(csv.read_lines(spark, str(tmp_path))) == ("a", "b.c")
    (tmp_path / "swapped.csv").write_text("b.c,a\n5,6\n")
    with pytest.raises(ValueError, match="must share one header"):
        csv.get_common_header(csv.read_lines(spark, str(tmp_path)))


def test_split_fields_preserves_quoted_commas_quotes_and_spaces(spark):
    long_field = "x," * 30_000
    lines = [
        '"a, b","say ""hi""", c ',
        "only",
        "1,2,3,surplus",
        f'1,"{long_field}",3',
        ',"",',
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [
        tuple(row)[1:] for row in csv.split_fields(lines_df, ["p", "q", "r"]).collect()
    ] == [
        ("a, b", 'say "hi"', " c ", True),
        ("only", None, None, False),
        ("1", "2", "3", False),
        ("1", long_field, "3", True),
        (None, None, None, True),
    ]


def test_short_and_long_lines_parse_identically(spark):
    lines = [
        f'{first},"a,b,c,d" ,last{extra_fields}'
        for extra_fields in ("", "," * 30_000)
        for first in ("x", "x" * 30_000)
    ]
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    short_row, long_row, *malformed_rows = (
        csv.split_fields(lines_df, ["p", "q", "r"])
        .select("q", "r", csv.WELL_FORMED_COL)
        .collect()
    )
    assert short_row == long_row and short_row[1:] == ("last", True)
    assert malformed_rows == [(short_row.q, "last", False)] * 2


def test_common_header_accepts_many_quoting_variants(spark):
    header_variants = [
        ",".join(f'"{n}"' if quote_mask >> n & 1 else str(n) for n in range(8))
        for quote_mask in range(256)
    ]
    lines_df = spark.createDataFrame(
        [(1, line) for line in header_variants], "line_no int, line string"
    )
    assert csv.get_common_header(lines_df) == tuple("01234567")


def test_inferred_types_are_applied_except_to_categorical_columns(spark):
    fields_df = spark.createDataFrame(
        [("1", "3000000000", " 1", "01"), (None, "+2", "NaN", "1")], list("abcd")
    )
    typed_df = csv.with_inferred_types(fields_df, fields_df.columns, keep_text=["d"])
    assert typed_df.dtypes == [
        ("a", "int"),
        ("b", "bigint"),
        ("c", "double"),
        ("d", "string"),
    ]
    assert tuple(typed_df.first()) == (1, 3_000_000_000, 1.0, "01")


def test_describe_schema_reports_inferred_types(spark, awkward_dir):
    expected = [
        row[:3] for row in query_rows(awkward_dir, preparation_sql.CSV_SCHEMA_INFERENCE)
    ]
    actual = steps.describe_schema(spark, awkward_dir).drop("nullable").collect()
    assert_same_rows(actual, expected)


def test_csv_load_is_idempotent(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "census_lines")
    loader = CsvLoader(
        spark, str(tmp_path), CSV_HEADER, CSV_TYPES, CENSUS_ROLES, HIGH_INCOME
    )
    for batch_df in (lines_df.where("file_id < 2"), lines_df, lines_df):
        loader.load(batch_df)
    assert_matches_sql(
        loader.account(), awkward_dir, preparation_sql.CSV_LOAD_WITH_QUARANTINE
    )

    valid_df = loader.table()
    quarantine_df = loader.quarantine()
    assert dict(valid_df.dtypes)["year_education"] == "double"
    assert {row.income for row in valid_df.collect()} == {"<=50K", ">50K"}
    line_keys_df = valid_df.select("file_id", "line_no").union(
        quarantine_df.select("file_id", "line_no")
    )
    assert_same_rows(
        line_keys_df.collect(),
        lines_df.where(csv.is_data_line()).select("file_id", "line_no").collect(),
    )
    assert quarantine_df.join(
        lines_df, ["file_id", "line_no", "line"], "left_anti"
    ).isEmpty()


def test_csv_load_quarantines_invalid_lines(spark, tmp_path):
    # Synthetic data: one valid line, then one line for each type of error.
    valid_line = '7,1,9,0,0,37.5,a,b,c,d,e,f,"g, h",>50K'
    lines = [
        ",".join(CSV_HEADER),
        valid_line,
        "",
        valid_line + ",",
        valid_line.replace("37.5", "n/a"),
        valid_line + ".",
    ]
    (tmp_path / "new.csv").write_text("\n".join(lines))
    loader = CsvLoader(
        spark,
        f"{tmp_path}/loads",
        CSV_HEADER,
        CSV_TYPES,
        CENSUS_ROLES,
        HIGH_INCOME,
        file_id_type="string",
    )
    loader.load(csv.read_lines(spark, f"{tmp_path}/new.csv"))
    [loaded] = loader.table().collect()
    assert (
        loaded.line_no,
        loaded.district_id,
        loaded.hours_per_week,
        loaded.occupation,
    ) == (2, 7, 37.5, "g, h")
    assert sorted(tuple(row)[1:] for row in loader.quarantine().collect()) == [
        (4, lines[3], "bad_field_count"),
        (5, lines[4], "bad_number"),
        (6, lines[5], "bad_income"),
    ]


def test_uncommitted_write_is_not_visible(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert not table.exists() and table.read().isEmpty()
    table.replace(spark.range(3))
    with pytest.raises(RuntimeError), table.folder.commit() as version:
        spark.range(9).write.parquet(f"{version.path}/rows")
        raise RuntimeError("stopped")
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"), tag="a tag/with: odd-characters")
    assert table.read().count() == 2
    assert [version[:2] for version in table.folder.versions()] == [
        (1, ""),
        (2, "a tag/with: odd-characters"),
    ]


def test_writer_discards_only_its_own_versions(spark, tmp_path):
    first_writer = VersionedFolder(spark, str(tmp_path))
    second_writer = VersionedFolder(spark, str(tmp_path))
    for writer in (first_writer, second_writer, second_writer, second_writer):
        with writer.commit():
            pass
    second_writer.discard_own_versions(keep=1)
    assert [version.number for version in first_writer.versions()] == [1, 4]


def test_upserts_keep_latest_revision_across_compaction(spark, tmp_path):
    schema = "key int, revision int, value string"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["key"], ["revision"], max_pending=2
    )
    batches = [
        [(1, 2, "new"), (2, 1, "a")],
        [(1, 1, "old")],
        [(2, 2, None)],
        [(3, 1, "c"), (1, 1, "old")],
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, schema), str(batch_id))
    assert_same_rows(table.read().collect(), [(1, 2, "new"), (2, 2, None), (3, 1, "c")])
    assert table.finished_loads() == ["0", "1", "2", "3"]
    assert len(table.folder.versions()) == 5


def test_merges_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    records_df, arrivals_df = (
        read_table(spark, awkward_dir, name)
        for name in ("census_records", "census_arrivals")
    )
    columns = ["district_id", *CENSUS_ROLES.features]
    for predicate in ("revision = 3", "revision < 3", "true"):
        RecordTable(records_df, str(tmp_path), columns).merge(
            arrivals_df.where(predicate)
        )
    merged_df = RecordTable(records_df, str(tmp_path), columns).read()
    result_df = merged_df.select(
        "record_id", "change", "arrival_id", *columns, "income"
    )
    assert_matches_sql(result_df, awkward_dir, serving_sql.MERGE_ARRIVALS_INTO_RECORDS)


def test_incremental_scoring_resumes_after_last_completed_load(
    spark, awkward_dir, tmp_path
):
    arrivals_df = read_table(spark, awkward_dir, "census_arrivals")
    is_early = F.col("received_at") < timestamp_ntz_literal(
        awkward.START + timedelta(days=20)
    )
    model = load_stored_forest(spark, awkward_dir)
    CurrentScores(spark, str(tmp_path), model, CENSUS_ROLES.features).catch_up(
        arrivals_df.where(is_early), loads=1
    )

    scores = CurrentScores(spark, str(tmp_path), model, CENSUS_ROLES.features)
    for _ in range(2):
        scores.catch_up(arrivals_df, loads=2)
    assert len(scores.table.finished_loads()) == 3
    assert_matches_sql(scores.read(), awkward_dir, serving_sql.INCREMENTAL_SCORE_UPSERT)


def test_late_arriving_records_are_scored(spark, tmp_path):
    tables = awkward.tables()
    cutoff = awkward.START + timedelta(days=20)
    on_time_rows = [
        row for row in tables["census_arrivals"] if row["received_at"] >= cutoff
    ]
    data_dir = awkward.write_tables(
        tmp_path / "data", tables | {"census_arrivals": on_time_rows}
    )
    output_dir = str(tmp_path / "job")
    corrected_id, withdrawn_id = (
        row.record_id
        for row in serving.incremental_score_upsert(spark, data_dir, output_dir).take(2)
    )

    late_rows = [
        row for row in tables["census_arrivals"] if row["received_at"] < cutoff
    ] + [
        on_time_rows[0]
        | {
            "arrival_id": -1,
            "record_id": corrected_id,
            "revision": 9,
            "withdrawn": False,
        },
        on_time_rows[0]
        | {
            "arrival_id": -2,
            "record_id": withdrawn_id,
            "revision": 9,
            "withdrawn": True,
        },
    ]
    awkward.write_tables(tmp_path / "data", {"census_arrivals": late_rows}, part="1")
    scores_df = serving.incremental_score_upsert(spark, data_dir, output_dir)
    assert_matches_sql(scores_df, data_dir, serving_sql.INCREMENTAL_SCORE_UPSERT)
    assert [
        row.arrival_id
        for row in scores_df.where(
            F.col("record_id").isin(corrected_id, withdrawn_id)
        ).collect()
    ] == [-1]


def test_small_merge_writes_only_changed_rows(spark, awkward_dir, tmp_path):
    records_df, arrivals_df = (
        read_table(spark, awkward_dir, name)
        for name in ("census_records", "census_arrivals")
    )
    table = RecordTable(records_df, str(tmp_path), ["district_id"], max_pending=1)
    table.merge(arrivals_df)
    existing_files = set(tmp_path.rglob("*.parquet"))
    correction_df = (
        arrivals_df.where("record_id = 7")
        .limit(1)
        .withColumns({"revision": F.lit(9), "withdrawn": F.lit(False)})
    )
    table.merge(correction_df.withColumn("district_id", F.lit(-5).cast("bigint")))
    assert (
        spark.read.parquet(
            *map(str, set(tmp_path.rglob("*.parquet")) - existing_files)
        ).count()
        == 1
    )
    merged_rows = table.read().collect()
    assert [row.district_id for row in merged_rows if row.record_id == 7] == [-5]
    table.merge(arrivals_df)
    assert len(table.snapshots.folder.versions()) == 2
    assert_same_rows(table.read().collect(), merged_rows)


def test_compaction_deletes_files_superseded_by_previous_compaction(spark, tmp_path):
    table = UpsertTable(
        spark,
        str(tmp_path),
        "id bigint, revision int",
        ["id"],
        ["revision"],
        max_pending=1,
        buckets=4,
    )
    for revision in range(3):
        table.upsert(
            spark.range(20).withColumn("revision", F.lit(revision)), str(revision)
        )
    assert [
        Path(version.path, "rows").exists() for version in table.folder.versions()
    ] == [False, False, True, True, True]
    lookup_df = table.read(spark.range(3, 4))
    assert (
        lookup_df.collect() == [(3, 2)]
        and len([name for name in lookup_df.inputFiles() if "_bucket=" in name]) == 1
    )


def test_scratch_tables_are_deleted_on_exit(spark):
    with runtime.scratch_tables(spark, "test") as materialize:
        [file, *_] = materialize(spark.range(3)).inputFiles()
        assert Path(urlparse(file).path).exists()
    assert not Path(urlparse(file).path).parent.parent.exists()


def test_incremental_scoring_handles_overlapping_and_out_of_order_loads(
    spark, awkward_dir, tmp_path
):
    arrivals_df = read_table(spark, awkward_dir, "census_arrivals")
    scores = CurrentScores(
        spark,
        str(tmp_path),
        load_stored_forest(spark, awkward_dir),
        CENSUS_ROLES.features,
    )
    for predicate in ("revision = 3", "revision >= 2", "revision = 1", "revision = 3"):
        scores.load(arrivals_df.where(predicate), predicate)
    assert_matches_sql(scores.read(), awkward_dir, serving_sql.INCREMENTAL_SCORE_UPSERT)


def test_shared_dir_must_be_configured_on_a_cluster():
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")

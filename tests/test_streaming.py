"""Test that streaming jobs produce the same tables regardless of batching and restarts."""

from datetime import timedelta
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES, CSV_HEADER
from tabgrove.models.settings import BoostingSettings, ForestSettings
from tabgrove.models.trees import ForestModel
from tabgrove.plans.inputs import gain_scenarios, load_labelled_records
from tabgrove.plans.preparation_sql import CSV_CLEAN_RECORDS
from tabgrove.sources.csv import stream_csv
from tabgrove.sources.registry import ModelRegistry
from tabgrove.sources.tables import read_table, stream_parquet, stream_table
from tabgrove.sources.upserts import UpsertTable
from tabgrove.sources.versions import VersionedFolder
from tabgrove.streaming import census, census_sql
from tabgrove.streaming.intake import CsvIngest, EncodingRefresh
from tabgrove.streaming.monitoring import DailyGainReport
from tabgrove.streaming.retraining import LiveScorer, Retrainer
from tests import awkward
from tests.sql import assert_matches_sql, assert_same_rows, query_rows

STREAMING_TABLES = ("census_lines", "census_arrivals", "income_checks", "score_log")
JOBS = [
    name
    for name in vars(census)
    if hasattr(census_sql, name.upper()) and name.startswith("stream_")
]


def write_input_batch(
    folder: Path, batch_index: int, num_batches: int, tables: dict | None = None
) -> str:
    """Write one batch of the streaming tables, out of event-time order; static tables go in the first batch."""
    tables = tables or awkward.tables()
    batch = {name: tables[name][batch_index::num_batches] for name in STREAMING_TABLES}
    return awkward.write_tables(
        folder, batch if batch_index else tables | batch, part=str(batch_index)
    )


def delete_last_commits(folder: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in folder.glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_jobs_are_idempotent_across_restarts_and_replayed_batches(
    spark, tmp_path, name
):
    job = getattr(census, name)
    job_dir = tmp_path / "job"
    job(spark, write_input_batch(tmp_path / "data", 0, 2), str(job_dir))
    delete_last_commits(job_dir)
    data_dir = write_input_batch(tmp_path / "data", 1, 2)
    assert_matches_sql(
        job(spark, data_dir, str(job_dir)), data_dir, getattr(census_sql, name.upper())
    )


def test_encoding_refresh_recovers_from_failure_between_writes(
    spark, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(EncodingRefresh, "MAX_PENDING", 1)
    job_dir = str(tmp_path / "job")
    census.stream_encoding_refresh(
        spark, write_input_batch(tmp_path / "data", 0, 3), job_dir
    )
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(UpsertTable, "upsert", failing_upsert)
        census.stream_encoding_refresh(
            spark, write_input_batch(tmp_path / "data", 1, 3), job_dir
        )
    data_dir = write_input_batch(tmp_path / "data", 2, 3)
    result = census.stream_encoding_refresh(spark, data_dir, job_dir)
    assert_matches_sql(result, data_dir, census_sql.STREAM_ENCODING_REFRESH)


def test_single_update_reads_one_bucket_and_writes_only_deltas(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(EncodingRefresh, "BUCKET_ROWS", 40)
    tables = awkward.tables()
    job_dir = tmp_path / "job"
    census.stream_encoding_refresh(
        spark, awkward.write_tables(tmp_path / "data", tables), str(job_dir)
    )
    reads = []
    read_partitions = VersionedFolder.read_partitions
    monkeypatch.setattr(
        VersionedFolder,
        "read_partitions",
        lambda *a: reads.append(a[4]) or read_partitions(*a),
    )
    correction = tables["census_arrivals"][0] | {
        "record_id": 7,
        "revision": 9,
        "withdrawn": False,
    }
    data_dir = awkward.write_tables(
        tmp_path / "data", {"census_arrivals": [correction]}, part="1"
    )
    result = census.stream_encoding_refresh(spark, data_dir, str(job_dir))
    assert_matches_sql(result, data_dir, census_sql.STREAM_ENCODING_REFRESH)
    assert (
        list(map(len, reads)) == [1]
        and len({path.name for path in job_dir.glob("forms/*/rows/_bucket=*")}) > 5
    )
    assert spark.read.parquet(
        f"{max(job_dir.glob('counts/v*'))}/rows"
    ).count() <= 2 * len(CENSUS_ROLES.features)


def test_join_matches_long_history_and_prunes_partitions_despite_outlier_date(
    spark, tmp_path, monkeypatch
):
    template = awkward.tables()["score_log"][0]
    job_dir = str(tmp_path / "job")
    day = timedelta(days=1)
    scores = [
        template
        | {"score_id": n, "record_id": 1, "scored_at": awkward.START + 3 * n * day}
        for n in range(300)
    ]
    checks = [
        {
            "check_id": n,
            "record_id": 1,
            "income": "?",
            "checked_at": awkward.START + 5 * n * day,
        }
        for n in range(180)
    ]
    data_dir = awkward.write_tables(
        tmp_path / "data", {"score_log": scores[1:], "income_checks": checks}
    )
    census.stream_match_verified_income(spark, data_dir, job_dir)

    reads = []
    read_partitions = VersionedFolder.read_partitions
    monkeypatch.setattr(
        VersionedFolder,
        "read_partitions",
        lambda *a: reads.append(a[4]) or read_partitions(*a),
    )
    outlier = template | {
        "score_id": -1,
        "record_id": 1,
        "scored_at": awkward.START + 40_000 * day,
    }
    awkward.write_tables(
        tmp_path / "data", {"score_log": [scores[0], outlier]}, part="1"
    )
    pairs = (
        census.stream_match_verified_income(spark, data_dir, job_dir)
        .select("score_id", "check_id")
        .collect()
    )
    assert_same_rows(
        pairs,
        [
            (s, c)
            for s, c in product(range(300), range(180))
            if 0 <= 5 * c - 3 * s <= 30
        ],
    )
    assert max(map(len, reads)) == 6


def test_late_scores_are_quarantined_without_duplicates(spark, awkward_dir, tmp_path):
    gain_report = DailyGainReport(
        spark, str(tmp_path), gain_scenarios(spark, awkward_dir)
    )
    gain_report.catch_up(stream_table(spark, awkward_dir, "score_log"))
    late_scores_sql = "SELECT DISTINCT score_id FROM score_log WHERE logged_at > scored_at + INTERVAL 48 HOUR"
    assert_matches_sql(
        gain_report.late_scores().select("score_id"), awkward_dir, late_scores_sql
    )


def test_daily_gain_is_recomputed_when_thresholds_change(spark, tmp_path):
    tables = awkward.tables()
    job_dir = str(tmp_path / "job")
    census.stream_daily_gain(
        spark, awkward.write_tables(tmp_path / "data", tables), job_dir
    )
    updated_scenarios = [
        scenario | {"threshold": 0.295} for scenario in tables["gain_scenarios"]
    ]
    data_dir = awkward.write_tables(
        tmp_path / "data", {"gain_scenarios": updated_scenarios}
    )
    assert_matches_sql(
        census.stream_daily_gain(spark, data_dir, job_dir),
        data_dir,
        census_sql.STREAM_DAILY_GAIN,
    )


def test_join_matches_across_batches_far_apart_in_event_time(spark, tmp_path):
    tables = awkward.tables()
    score = tables["score_log"][0] | {"record_id": 1, "scored_at": awkward.START}
    check = {"record_id": 1, "income": ">50K"}
    month = timedelta(days=30)
    batches = [
        ([], [check | {"check_id": 1, "checked_at": awkward.START + month}]),
        ([], [check | {"check_id": 2, "checked_at": awkward.START + 9 * month}]),
        ([score], []),
        ([score, score | {"score_id": -1, "scored_at": awkward.START + 8 * month}], []),
    ]
    for part, (scores, checks) in enumerate(batches):
        data_dir = awkward.write_tables(
            tmp_path / "data", {"score_log": scores, "income_checks": checks}, str(part)
        )
        pairs = census.stream_match_verified_income(
            spark, data_dir, str(tmp_path / "job")
        )
    assert_same_rows(
        pairs.select("score_id", "check_id").collect(),
        [(score["score_id"], 1), (-1, 2)],
    )


def test_late_scores_merge_and_retract_alerts(spark, tmp_path):
    template = awkward.tables()["score_log"][0]
    score_ids = count()

    def make_score(day: int, label: int) -> dict:
        """Build a score row that predicts class 0."""
        scored_at = awkward.START.replace(day=day)
        return template | {
            "score_id": next(score_ids),
            "scored_at": scored_at,
            "label": label,
            "prediction": 0.0,
        }

    def run_alert_job(*scores: dict) -> list[tuple[int, int]]:
        data_dir = awkward.write_tables(
            tmp_path / "data", {"score_log": list(scores)}, str(scores[0]["score_id"])
        )
        alerts = census.stream_baseline_alerts(
            spark, data_dir, str(tmp_path / "job")
        ).collect()
        return sorted((alert.first_day.day, alert.last_day.day) for alert in alerts)

    assert run_alert_job(*(make_score(day, label=1) for day in (1, 2, 4, 5))) == [
        (1, 2),
        (4, 5),
    ]
    assert run_alert_job(make_score(3, label=1)) == [(1, 5)]
    # Class 0 becomes the majority class on day 2, so the model now ties the majority-class baseline.
    assert run_alert_job(make_score(2, label=0), make_score(2, label=0)) == [(3, 5)]


def test_csv_files_are_ingested_incrementally(spark, tmp_path):
    lines = [row for row in awkward.tables()["census_lines"] if row["file_id"] != 9]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for file_ids in ((0, 1), (2, 3)):
        for file_id in file_ids:
            text = "".join(
                f"{row['line']}\n" for row in lines if row["file_id"] == file_id
            )
            (landing_dir / f"{file_id}.csv").write_text(text, encoding="utf-8")
        job = CsvIngest(
            spark, str(tmp_path / "job"), CENSUS_ROLES, file_id_type="string"
        )
        job.catch_up(stream_csv(spark, str(landing_dir), CSV_HEADER))
    expected = query_rows(
        awkward.write_tables(tmp_path / "data", {"census_lines": lines}),
        CSV_CLEAN_RECORDS,
    )
    assert_same_rows(
        job.table().drop("file_id").collect(), [row[1:] for row in expected]
    )
    assert job.table().select("file_id").distinct().count() == 3


def test_better_model_is_promoted_without_stopping_scorer(spark, medium_dir, tmp_path):
    table_names = ("census_arrivals", "income_checks")
    tables = {
        name: read_table(spark, medium_dir, name).toArrow().to_pylist()
        for name in table_names
    }
    first_batch = tables["census_arrivals"][:3000]
    second_batch = tables["census_arrivals"][2900:]
    data_dir = awkward.write_tables(
        tmp_path / "data", tables | {"census_arrivals": first_batch}
    )
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    registry.publish(ForestModel.undecided(CENSUS_ROLES), "undecided")

    def retrain() -> Retrainer:
        retrainer = Retrainer(
            load_labelled_records(spark, medium_dir),
            lambda: read_table(spark, data_dir, "census_arrivals"),
            str(tmp_path / "retrainer"),
            CENSUS_ROLES,
            registry,
            forest=ForestSettings(trees=10),
            boosting=BoostingSettings(rounds=10, max_depth=3),
        )
        retrainer.catch_up(stream_table(spark, data_dir, "income_checks"))
        return retrainer

    scorer = LiveScorer(
        spark,
        str(tmp_path / "scorer"),
        CENSUS_ROLES,
        registry,
        interval="100 milliseconds",
    )
    [scoring_query] = scorer.start(stream_table(spark, data_dir, "census_arrivals"))
    try:
        scoring_query.processAllAvailable()
        candidates = retrain().contests().collect()
        awkward.write_tables(
            tmp_path / "data", {"census_arrivals": second_batch}, part="1"
        )
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()

    best = min(candidates, key=lambda row: row.log_loss)
    assert (
        [row.model for row in candidates if row.won]
        == [best.model]
        == [registry.current().tag]
    )
    versions = {row["arrival_id"]: 2 for row in second_batch} | {
        row["arrival_id"]: 1 for row in first_batch
    }
    active_ids = {
        row["arrival_id"] for row in first_batch + second_batch if not row["withdrawn"]
    }
    expected = [(arrival_id, versions[arrival_id]) for arrival_id in active_ids]
    assert_same_rows(
        scorer.scores().select("arrival_id", "model_version").collect(), expected
    )
    assert (
        scorer.scores()
        .where((F.col("p1") == 0.5) != (F.col("model_version") == 1))
        .isEmpty()
    )

    delete_last_commits(tmp_path / "scorer")
    restarted_scorer = LiveScorer(
        spark, str(tmp_path / "scorer"), CENSUS_ROLES, registry
    )
    restarted_scorer.catch_up(stream_table(spark, data_dir, "census_arrivals"))
    assert restarted_scorer.scores().count() == len(expected)


def test_corrected_label_triggers_retraining_but_unchanged_label_does_not(
    spark, small_dir, tmp_path, monkeypatch
):
    def record_retraining(retrainer, _records, verified, checksum):
        with retrainer.held.commit(f"{verified}_{checksum}"):
            retrained_batches.append(batch_index)

    monkeypatch.setattr(Retrainer, "_hold_contest", record_retraining)
    registry = ModelRegistry(spark, str(tmp_path / "models"))
    retrained_batches = []
    registry.publish(ForestModel.undecided(CENSUS_ROLES), "undecided")
    records = load_labelled_records(spark, small_dir)
    arrivals = read_table(spark, small_dir, "census_arrivals")
    for batch_index, income in enumerate([">50K", ">50K", "<=50K"]):
        check = awkward.tables()["income_checks"][0] | {
            "check_id": batch_index,
            "record_id": 1,
            "income": income,
        }
        data_dir = awkward.write_tables(
            tmp_path / "data", {"income_checks": [check]}, part=str(batch_index)
        )
        retrainer = Retrainer(
            records,
            lambda: arrivals,
            str(tmp_path / "retrainer"),
            CENSUS_ROLES,
            registry,
        )
        retrainer.catch_up(stream_table(spark, data_dir, "income_checks"))
    assert retrained_batches == [0, 2]


def test_partitioned_table_streams_same_as_unpartitioned(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "score_log").write.partitionBy("model_name").parquet(
        f"{tmp_path}/score_log.parquet"
    )
    assert_matches_sql(
        census.stream_running_report(spark, str(tmp_path)),
        small_dir,
        census_sql.STREAM_RUNNING_REPORT,
    )


def test_file_path_with_comma_streams_only_that_file(spark, tmp_path):
    for number, name in enumerate(["web,books.parquet", "books.parquet"]):
        pq.write_table(pa.table({"number": [number]}), tmp_path / name)
    stream_df = stream_parquet(spark, f"{tmp_path}/web,books.parquet", "number long")
    stream_df.writeStream.format("memory").queryName("one_file").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert spark.table("one_file").collect() == [(0,)]

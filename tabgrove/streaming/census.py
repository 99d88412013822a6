"""Streaming job entry points for the census tables.

Each function streams its input tables, processes the available data, and returns the table that
the job maintains. Subsequent calls with the same `folder` process only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.census import CENSUS_ROLES, CSV_HEADER
from tabgrove.operators.encoding import fit_vocabulary
from tabgrove.plans.inputs import gain_scenarios, load_stored_booster
from tabgrove.runtime import new_work_dir
from tabgrove.sources.csv import parse_lines
from tabgrove.sources.tables import read_table, stream_table
from tabgrove.streaming.intake import (
    ArrivalScorer,
    CsvIngest,
    EncodingRefresh,
    UnseenCategoryTracker,
)
from tabgrove.streaming.monitoring import (
    BaselineAlerts,
    DailyGainReport,
    RunningReport,
    VerifiedOutcomeJoiner,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the cleaned CSV lines to a labelled table, and aggregate it by label and education."""
    job = CsvIngest(spark, folder or new_work_dir(spark, "csv-ingest"), CENSUS_ROLES)
    job.catch_up(parse_lines(stream_table(spark, data_dir, "census_lines"), CSV_HEADER))
    has_nulls = F.greatest(*(F.col(name).isNull() for name in CENSUS_ROLES.continuous))
    return (
        job.table()
        .groupBy("label", "education")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("file_id").alias("files"),
            F.count_if(has_nulls).alias("incomplete"),
            F.avg("hours_per_week").alias("mean_hours"),
        )
    )


def stream_score_arrivals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each arriving form once with the stored booster."""
    model = load_stored_booster(spark, data_dir)
    job = ArrivalScorer(spark, folder or new_work_dir(spark, "arrival-scores"), model)
    job.catch_up(stream_table(spark, data_dir, "census_arrivals"))
    return job.scores()


def stream_unseen_categories(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the categories in arriving forms that do not occur in the labelled records."""
    vocabulary = fit_vocabulary(
        read_table(spark, data_dir, "census_records"), CENSUS_ROLES.categorical
    )
    job = UnseenCategoryTracker(
        spark,
        folder or new_work_dir(spark, "unseen-categories"),
        CENSUS_ROLES,
        vocabulary,
    )
    job.catch_up(stream_table(spark, data_dir, "census_arrivals"))
    return job.watch_list.read()


def stream_encoding_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update the records' vocabularies and means as forms arrive."""
    records = read_table(spark, data_dir, "census_records")
    job = EncodingRefresh(
        records, folder or new_work_dir(spark, "encoding-refresh"), CENSUS_ROLES
    )
    job.catch_up(stream_table(spark, data_dir, "census_arrivals"))
    return job.read()


def stream_running_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update each model's classification report, deduplicating redelivered scores."""
    job = RunningReport(spark, folder or new_work_dir(spark, "running-report"))
    job.catch_up(stream_table(spark, data_dir, "score_log"))
    return job.report.read()


def stream_daily_gain(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate each model's gain by day and scenario, excluding scores logged over two days late."""
    job = DailyGainReport(
        spark,
        folder or new_work_dir(spark, "daily-gain"),
        gain_scenarios(spark, data_dir),
    )
    job.catch_up(stream_table(spark, data_dir, "score_log"))
    return job.ledger.read()


def stream_baseline_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Alert on models that underperform the majority-class baseline for two or more consecutive days."""
    job = BaselineAlerts(spark, folder or new_work_dir(spark, "baseline-alerts"))
    job.catch_up(stream_table(spark, data_dir, "score_log"))
    return job.alerts.read()


def stream_match_verified_income(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join scores to the income checks that follow within 30 days, and add each verified outcome."""
    job = VerifiedOutcomeJoiner(
        spark, folder or new_work_dir(spark, "verified-outcomes"), CENSUS_ROLES
    )
    job.catch_up(
        stream_table(spark, data_dir, "score_log"),
        stream_table(spark, data_dir, "income_checks"),
    )
    return job.pairs()

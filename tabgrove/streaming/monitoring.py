"""Streaming jobs that monitor deployed models using the score log.

For reports, alerts and the gain ledger, Spark's state store holds the aggregates, which are small:
a few numbers per model and day. After each micro-batch the derived table is written as a new
snapshot, so retrying a batch is idempotent.
"""

from collections.abc import Sequence
from datetime import timedelta
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabgrove.functions import metrics
from tabgrove.functions.probability import is_binary, outcome
from tabgrove.operators import thresholds
from tabgrove.operators.breakdowns import find_streaks_below_baseline
from tabgrove.operators.evaluation import normalize_scores, aggregate_counts_and_loss
from tabgrove.operators.grouping import salted_join
from tabgrove.operators.revisions import get_labelled_checks
from tabgrove.operators.thresholds import Scenario
from tabgrove.roles import ColumnRoles
from tabgrove.sources.tables import SCHEMAS
from tabgrove.sources.versions import SnapshotTable, VersionedFolder
from tabgrove.streaming.base import StreamJob, batch_tag, deduplicate_stream


class RunningReport(StreamJob):
    """Maintains a cumulative classification report for each model."""

    SCHEMA = (
        "model_name string, n bigint, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, "
        "majority_baseline double, log_loss double, mcc double"
    )

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.report = SnapshotTable(spark, self._path("report"), self.SCHEMA)

    def start(self, score_log: DataFrame) -> list[StreamingQuery]:
        scores = normalize_scores(score_log).select(
            "score_id", "model_name", "label", "prediction", "p0", "p1"
        )
        aggregates = aggregate_counts_and_loss(
            deduplicate_stream(scores, "score_id"), ["model_name"]
        )

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self.report.replace(
                batch_df.select("model_name", *metrics.classification_report_columns())
            )

        return [self._on_each_batch(aggregates, "report", write_batch, mode="complete")]


class BaselineAlerts(StreamJob):
    """Reports streaks of consecutive days on which a model fell below the majority-class baseline.

    Alerts are recomputed from the daily counts, so late scores can start, extend, merge or
    cancel them.
    """

    MIN_DAYS = 2
    SCHEMA = (
        "model_name string, first_day date, last_day date, n bigint, correct bigint, "
        "baseline_correct bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.alerts = SnapshotTable(spark, self._path("alerts"), self.SCHEMA)

    def start(self, score_log: DataFrame) -> list[StreamingQuery]:
        label = F.col("label")
        prediction = F.col("prediction")
        scores = score_log.where(is_binary(label) & is_binary(prediction)).select(
            "score_id",
            "model_name",
            F.col("scored_at").cast("date").alias("day"),
            label,
            prediction,
        )
        daily_counts = (
            deduplicate_stream(scores, "score_id")
            .groupBy("model_name", "day")
            .agg(*metrics.count_aggregates(label, prediction))
        )

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self.alerts.replace(
                find_streaks_below_baseline(
                    batch_df, "day", ["model_name"], self.MIN_DAYS
                )
            )

        return [
            self._on_each_batch(daily_counts, "alerts", write_batch, mode="complete")
        ]


class DailyGainReport(StreamJob):
    """Computes each model's gain per day and scenario. Scores logged too late to act on go to a separate table.

    Lateness depends on the score's own timestamps, not on processing time, so there is no
    watermark. Counts are binned by the scenario thresholds. Changed gains and costs apply from the
    next micro-batch; changed thresholds use a new checkpoint, so the counts are recomputed.
    """

    LATE_AFTER = timedelta(hours=48)
    SCHEMA = (
        "model_name string, scored_day date, scenario_id bigint, on_time bigint, late bigint, "
        "tp bigint, fp bigint, gain bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scenarios: Sequence[Scenario],
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self.scenarios = scenarios
        self.ledger = SnapshotTable(spark, self._path("ledger"), self.SCHEMA)

    def start(self, score_log: DataFrame) -> list[StreamingQuery]:
        is_late = F.col("logged_at") > F.col("scored_at") + self.LATE_AFTER
        bin_edges = sorted({scenario.threshold for scenario in self.scenarios})
        scores = normalize_scores(score_log).select(
            "score_id",
            "model_name",
            F.col("scored_at").cast("date").alias("scored_day"),
            is_late.alias("is_late"),
            F.when(~is_late, thresholds.floor_to_threshold(bin_edges)).alias("p0"),
            "label",
        )
        bin_counts = (
            deduplicate_stream(scores, "score_id")
            .groupBy("model_name", "scored_day", "p0")
            .agg(
                F.count_if(~F.col("is_late")).alias("on_time"),
                F.count_if("is_late").alias("late"),
                *metrics.class_count_aggregates(F.col("label")),
            )
        )
        checkpoint_name = f"ledger-{crc32(repr(bin_edges).encode()):08x}"
        return [
            self._on_each_batch(
                bin_counts, checkpoint_name, self._write_ledger, mode="complete"
            ),
            self._append(
                deduplicate_stream(score_log.where(is_late), "score_id"), "late_scores"
            ),
        ]

    def late_scores(self) -> DataFrame:
        """Return the deduplicated late scores."""
        return self._read_appended("late_scores", SCHEMAS["score_log"])

    def _write_ledger(self, counts: DataFrame, _: int) -> None:
        self.ledger.replace(
            thresholds.aggregate_scenario_gains(
                counts,
                self.scenarios,
                ["model_name", "scored_day"],
                ["on_time", "late"],
            )
        )


class VerifiedOutcomeJoiner(StreamJob):
    """Joins each score to the income checks of the same record within the following 30 days.

    Either side may arrive first or arbitrarily late, so no message can ever be evicted. A
    stream-stream join would keep them all in state and send all scores for a hot key to one task.
    Instead, messages are stored in Parquet, partitioned by 30-day period, and each micro-batch
    reads only its own and adjacent partitions. The join key is record and period, so scores are
    compared only with checks close in time, and the join is salted to handle skewed records.
    """

    WITHIN = timedelta(days=30)
    SCHEMA = "score_id bigint, check_id bigint, model_name string, verified_label int, outcome string"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roles: ColumnRoles,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self.roles = roles
        self.batches = VersionedFolder(spark, self._path("batches"))

    def start(
        self, score_log: DataFrame, income_checks: DataFrame
    ) -> list[StreamingQuery]:
        scores = score_log.where(F.col("record_id").isNotNull()).select(
            F.lit("score").alias("kind"),
            F.col("score_id").alias("id"),
            F.col("scored_at").alias("time"),
            "record_id",
            "model_name",
            "prediction",
        )
        checks = get_labelled_checks(income_checks, self.roles).select(
            F.lit("check").alias("kind"),
            F.col("check_id").alias("id"),
            F.col("checked_at").alias("time"),
            "record_id",
            "label",
        )
        return [
            self._on_each_batch(
                scores.unionByName(checks, allowMissingColumns=True),
                "pairs",
                self._match,
            )
        ]

    def pairs(self) -> DataFrame:
        """Return the score-check pairs matched so far."""
        return self.batches.read_parts(self.batches.versions(), "pairs", self.SCHEMA)

    def _match(self, messages: DataFrame, batch_id: int) -> None:
        """Write a batch's new messages and the resulting pairs in a single commit."""
        tag = batch_tag(batch_id)
        committed = self.batches.versions()
        if committed and committed[-1].tag == tag:
            return
        # Safe to collect: about twelve periods per year at any volume. Duplicate messages share a period.
        periods = [
            period
            for [period] in messages.select(self._period("time")).distinct().collect()
        ]
        if not periods:
            return
        nearby_periods = sorted(
            {period + offset for period in periods for offset in (-1, 0, 1)}
        )
        existing_df = self.batches.read_partitions(
            committed, "messages", "period", nearby_periods, messages.schema
        )
        with self.batches.commit(tag) as version:
            deduped_df = messages.distinct().join(
                existing_df, ["kind", "id"], "left_anti"
            )
            sorted_df = deduped_df.withColumn(
                "period", self._period("time")
            ).sortWithinPartitions("period", "kind")
            sorted_df.write.partitionBy("period").parquet(f"{version.path}/messages")
            new_df = self.batches.read_partitions(
                [version], "messages", "period", periods, messages.schema
            )
            pairs = self._pairs(new_df, existing_df.unionByName(new_df))
            if committed:
                pairs = pairs.union(self._pairs(existing_df, new_df))
            pairs.write.parquet(f"{version.path}/pairs")

    def _period(self, time_col: str) -> Column:
        return F.floor(F.unix_date(F.col(time_col).cast("date")) / self.WITHIN.days)

    def _pairs(self, score_source: DataFrame, check_source: DataFrame) -> DataFrame:
        scores = score_source.where(F.col("kind") == "score").select(
            F.col("id").alias("score_id"),
            "time",
            "record_id",
            "model_name",
            "prediction",
        )
        checks = check_source.where(F.col("kind") == "check").select(
            F.col("id").alias("check_id"),
            F.col("time").alias("checked_at"),
            "record_id",
            "label",
        )
        scored_at, label = F.col("time"), F.col("label")
        score_period = self._period("time")
        scores = scores.withColumn(
            "period", F.explode(F.array(score_period, score_period + 1))
        )
        checks = checks.withColumn("period", self._period("checked_at"))
        return (
            salted_join(scores, checks, ["record_id", "period"], ["score_id"])
            .where(F.col("checked_at").between(scored_at, scored_at + self.WITHIN))
            .select(
                "score_id",
                "check_id",
                "model_name",
                label.alias("verified_label"),
                outcome(label, F.col("prediction")).alias("outcome"),
            )
        )

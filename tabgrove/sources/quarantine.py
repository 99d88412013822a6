"""Loaders that keep valid rows, quarantine invalid rows with a reason, and reconcile row counts.

Each load scans its input once: a single partitioned write routes rows to the table or the quarantine.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.functions.values import column, parse_number, quoted
from tabgrove.operators.cleaning import rename_columns
from tabgrove.operators.evaluation import score_rejection_reason
from tabgrove.roles import ColumnRoles
from tabgrove.sources.csv import (
    WELL_FORMED_COL,
    is_data_line,
    split_fields,
    cast_fields,
)
from tabgrove.sources.versions import VersionedFolder

LINE_REJECTION_REASONS = ("bad_field_count", "bad_number", "bad_income")
SCORE_REJECTION_REASONS = ("bad_label", "bad_probability", "bad_prediction")


class CsvLoader:
    """Incrementally loads line tables into a typed table and a quarantine table under `folder`.

    `types` maps non-string fields to their data types. Each load commits atomically and skips files
    that were already ingested. Set `file_id_type` to `string` for lines read directly from files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        header: Sequence[str],
        types: Mapping[str, str],
        roles: ColumnRoles,
        positive_label: str,
        file_id_type: str = "bigint",
    ):
        self.loads = VersionedFolder(spark, folder)
        self.header = header
        self.types = types
        self.roles = roles
        self.positive = positive_label
        self.file_id = f"file_id {file_id_type}"

    def load(self, lines: DataFrame) -> None:
        """Ingest the files in `lines` that have not been loaded yet."""
        if self.loads.latest():
            lines = lines.join(self.account().select("file_id"), "file_id", "left_anti")
        reason = F.col("reason")
        status = (
            F.when(~is_data_line(), "skipped")
            .when(reason.isNull(), "loaded")
            .otherwise("rejected")
        )
        is_loaded = F.col("kind") == "loaded"
        classified_df = (
            split_fields(lines, self.header)
            .withColumn("reason", F.when(is_data_line(), self._defect()))
            .withColumn("kind", status)
        )
        output_df = cast_fields(classified_df, self.types).select(
            "kind",
            "file_id",
            F.col("line_no").cast("bigint"),
            "reason",
            F.when(~is_loaded, F.col("line")).alias("line"),
            *(F.when(is_loaded, column(name)).alias(name) for name in self.header),
        )
        output_df = rename_columns(output_df, self.roles.renamed)
        with self.loads.commit() as version:
            output_df.write.partitionBy("kind").parquet(f"{version.path}/lines")
            written_df = lines.sparkSession.read.schema(output_df.schema).parquet(
                f"{version.path}/lines"
            )
            self._count_by_file(written_df).write.parquet(f"{version.path}/files")

    def table(self) -> DataFrame:
        """Return the loaded rows with their final column names and types."""
        fields = [
            f"{quoted(self.roles.new_name(name))} {self.types.get(name, 'string')}"
            for name in self.header
        ]
        return self._read("lines/kind=loaded", "line_no bigint", *fields)

    def quarantine(self) -> DataFrame:
        """Return the rejected lines with their source location, raw text and first rejection reason."""
        return self._read(
            "lines/kind=rejected", "line_no bigint", "line string", "reason string"
        )

    def account(self) -> DataFrame:
        """Return per-file counts of data lines by load outcome."""
        count_cols = ("data_lines", *LINE_REJECTION_REASONS, "loaded", "positives")
        return self._read("files", *(f"{name} bigint" for name in count_cols))

    def _read(self, subfolder: str, *fields: str) -> DataFrame:
        return self.loads.read_parts(
            self.loads.versions(), subfolder, ", ".join([self.file_id, *fields])
        )

    def _defect(self) -> Column:
        roles = self.roles
        bad_number = F.lit(False)
        for name in self.header:
            if roles.new_name(name) in roles.continuous:
                bad_number |= (
                    column(name).isNotNull() & parse_number(column(name)).isNull()
                )
        valid_target = F.coalesce(
            column(roles.target).isin(roles.negative, self.positive), F.lit(False)
        )
        conditions = (~F.col(WELL_FORMED_COL), bad_number, ~valid_target)
        return F.coalesce(*map(F.when, conditions, LINE_REJECTION_REASONS))

    def _count_by_file(self, df: DataFrame) -> DataFrame:
        return df.groupBy("file_id").agg(
            F.count_if(F.col("kind") != "skipped").alias("data_lines"),
            *(
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in LINE_REJECTION_REASONS
            ),
            F.count_if(F.col("kind") == "loaded").alias("loaded"),
            F.count_if(column(self.roles.target) == self.positive).alias("positives"),
        )


class ValidatedScoreLog:
    """A deduplicated score log stored under `folder`, with invalid scores quarantined."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.checks = VersionedFolder(spark, folder)

    def check(self, score_log: DataFrame) -> None:
        """Validate `score_log` and replace both tables. Assumes redelivered scores are exact duplicates."""
        scores = (
            score_log.groupBy(*score_log.columns)
            .agg(F.count("*").alias("deliveries"))
            .withColumn("reason", score_rejection_reason())
            .withColumn(
                "kind", F.when(F.col("reason").isNull(), "sound").otherwise("rejected")
            )
        )
        with self.checks.commit() as version:
            # Write an empty table so the schema is available even when the log has no rows.
            scores.limit(0).write.parquet(f"{version.path}/schema")
            scores.write.partitionBy("kind").parquet(f"{version.path}/scores")

    def sound(self) -> DataFrame:
        """Return the scores that are valid for evaluation."""
        return (
            self._read()
            .where(F.col("kind") == "sound")
            .drop("kind", "reason", "deliveries")
        )

    def quarantine(self) -> DataFrame:
        """Return the invalid scores with their rejection `reason`."""
        return (
            self._read().where(F.col("kind") == "rejected").drop("kind", "deliveries")
        )

    def account(self, group_cols: Sequence[str]) -> DataFrame:
        """Return the total (`n`), duplicate, rejected and valid row counts for each group."""
        reason_col = F.col("reason")
        return (
            self._read()
            .groupBy(*group_cols)
            .agg(
                F.sum("deliveries").alias("n"),
                (F.sum("deliveries") - F.count("*")).alias("repeats"),
                *(
                    F.count_if(reason_col == reason).alias(reason)
                    for reason in SCORE_REJECTION_REASONS
                ),
                F.count_if(reason_col.isNull()).alias("sound"),
            )
        )

    def _read(self) -> DataFrame:
        path = self.checks.latest().path
        schema = self.spark.read.parquet(f"{path}/schema").schema
        return self.spark.read.schema(schema).parquet(f"{path}/scores")

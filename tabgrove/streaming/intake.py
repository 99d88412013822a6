"""Streaming jobs for CSV files and census form arrivals: cleaning, scoring and feature monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabgrove.functions.values import category, column, quoted
from tabgrove.models.trees import BoosterModel
from tabgrove.operators.cleaning import cast_numerics, clean, fill_categoricals
from tabgrove.operators.codebook import Codebook
from tabgrove.operators.encoding import index_categories
from tabgrove.operators.grouping import get_latest_per_key, with_rank
from tabgrove.operators.profiling import unpivot_features
from tabgrove.operators.revisions import (
    RECORD_ID,
    REVISION_ORDER,
    is_withdrawn,
    get_latest_arrivals,
)
from tabgrove.roles import ColumnRoles
from tabgrove.runtime import broadcast_if_small, cached
from tabgrove.sources.upserts import UpsertTable
from tabgrove.sources.versions import SnapshotTable, Version, VersionedFolder
from tabgrove.streaming.base import StreamJob, batch_tag, deduplicate_stream

_TOTALS_PREFIX = "totals-"


class CsvIngest(StreamJob):
    """Cleans incoming CSV lines and appends them to a labelled table.

    The input stream has string fields and a `file_id`, as returned by `csv.stream_csv` for a folder
    of files or `csv.parse_lines` for a table of lines. Set `file_id_type` to `string` for the former.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roles: ColumnRoles,
        interval: str | None = None,
        file_id_type: str = "bigint",
    ):
        super().__init__(spark, folder, interval)
        self.roles = roles
        self.schema = ", ".join(
            [f"file_id {file_id_type}", "label int"]
            + [f"{quoted(name)} string" for name in roles.categorical]
            + [f"{quoted(name)} double" for name in roles.continuous]
        )

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        return [self._append(clean(raw_df, self.roles, ["file_id"]), "labelled")]

    def table(self) -> DataFrame:
        """Return the rows appended so far."""
        return self._read_appended("labelled", self.schema)


class ArrivalScorer(StreamJob):
    """Appends one score per distinct arrival, skipping withdrawals."""

    SCHEMA = "arrival_id bigint, record_id bigint, revision int, margin double, p1 double, prediction double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BoosterModel,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self.model = model

    def start(self, arrivals: DataFrame) -> list[StreamingQuery]:
        id_cols = ["arrival_id", "record_id", "revision"]
        forms = arrivals.where(~is_withdrawn()).select(
            *id_cols, *self.model.roles.features
        )
        scored = self.model.transform(deduplicate_stream(forms, "arrival_id"))
        return [
            self._append(
                scored.select(*id_cols, "margin", "p1", "prediction"), "scores"
            )
        ]

    def scores(self) -> DataFrame:
        """Return the scores written so far."""
        return self._read_appended("scores", self.SCHEMA)


class UnseenCategoryTracker(StreamJob):
    """Tracks categories missing from `vocabulary`, with their counts and first and last seen dates.

    Only arrivals with an unseen category are kept in the streaming state.
    """

    SCHEMA = (
        "feature string, category string, arrivals bigint, first_arrival_id bigint, first_day date, "
        "last_day date"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roles: ColumnRoles,
        vocabulary: Codebook,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, interval)
        self.roles = roles
        self.vocabulary = vocabulary
        self.watch_list = SnapshotTable(spark, self._path("watch_list"), self.SCHEMA)

    def start(self, arrivals: DataFrame) -> list[StreamingQuery]:
        features = self.roles.categorical
        unseen_cols = [
            F.when(column(f"{c}_indexed").isNull(), category(column(c))).alias(c)
            for c in features
        ]
        unseen_df = (
            index_categories(arrivals, self.vocabulary, features)
            .select("arrival_id", "received_at", *unseen_cols)
            .dropna(how="all", subset=list(features))
        )
        category_stats = (
            unpivot_features(
                deduplicate_stream(unseen_df, "arrival_id"),
                features,
                keep=["arrival_id", "received_at"],
            )
            .where(F.col("category").isNotNull())
            .groupBy("feature", "category")
            .agg(
                F.count("*").alias("arrivals"),
                F.min_by("arrival_id", F.struct("received_at", "arrival_id")).alias(
                    "first_arrival_id"
                ),
                F.min("received_at").cast("date").alias("first_day"),
                F.max("received_at").cast("date").alias("last_day"),
            )
        )

        def write_batch(batch_df: DataFrame, _: int) -> None:
            self.watch_list.replace(batch_df)

        return [
            self._on_each_batch(
                category_stats, "watch_list", write_batch, mode="complete"
            )
        ]


class EncodingRefresh(StreamJob):
    """Incrementally updates the vocabularies and means of `records` as forms are added, revised or withdrawn.

    The records are aggregated once and stored in buckets of about `BUCKET_ROWS` rows. After that,
    each micro-batch reads only the buckets of the affected forms and writes only deltas: the old
    values, negated, and the new values. Deltas are summed and ranked on read. Sums are decimals, so
    retracting a value leaves no floating-point error.
    """

    BUCKET_ROWS = 250_000
    # After this many delta batches, the next batch compacts them into totals.
    MAX_PENDING = 50
    SCHEMA = "feature string, category string, n bigint, total decimal(38,9)"

    def __init__(
        self,
        records: DataFrame,
        folder: str,
        roles: ColumnRoles,
        interval: str | None = None,
    ):
        super().__init__(records.sparkSession, folder, interval)
        self.roles = roles
        self.records = self._cleaned(records).select(
            RECORD_ID,
            F.lit(None).cast("int").alias("revision"),
            F.lit(None).cast("bigint").alias("arrival_id"),
            F.lit(False).alias("withdrawn"),
            *roles.features,
        )
        self.counts = VersionedFolder(self.spark, self._path("counts"))
        self.forms: UpsertTable | None = None

    def start(self, arrivals: DataFrame) -> list[StreamingQuery]:
        """Run the initial load if needed and start the query. The first counts version's tag is the bucket count."""
        if not self.counts.latest():
            num_buckets = self.records.count() // self.BUCKET_ROWS + 1
            self._write_counts(
                self._contributions(self.records.withColumn("sign", F.lit(1))),
                str(num_buckets),
            )
        num_buckets = int(self.counts.versions()[0].tag)
        self.forms = UpsertTable(
            self.spark,
            self._path("forms"),
            self.records.schema,
            [RECORD_ID],
            REVISION_ORDER,
            buckets=num_buckets,
        )
        if not self.forms.finished_loads():
            self.forms.upsert(self.records, "records")
        return [self._on_each_batch(arrivals, "statistics", self._apply)]

    def read(self) -> DataFrame:
        """Return one row per category with its count and index, and one per continuous feature with its mean."""
        # Keep a row for each continuous feature, even if it has no values left.
        continuous = self.spark.range(1).select(
            F.explode(F.lit(list(self.roles.continuous))).alias("feature")
        )
        deltas = self.counts.read_parts(self._live_counts(), "rows", self.SCHEMA)
        is_category = F.col("category").isNotNull()
        totals = _sum_contributions(
            deltas.unionByName(continuous, allowMissingColumns=True)
        )
        totals = totals.where(~is_category | (F.col("n") > 0))
        ranked = with_rank(
            totals, ["feature"], [F.desc("n"), "category"], "rank", "size"
        )
        index = F.when(is_category, F.col("rank").cast("int")).alias("category_index")
        mean = F.try_divide(F.col("total").cast("double"), "n").alias("mean_value")
        return ranked.select("feature", "category", "n", index, mean)

    def _apply(self, arrivals: DataFrame, batch_id: int) -> None:
        """Write the counts before upserting the forms, so a retried batch can tell which step remains."""
        tag = batch_tag(batch_id)
        with cached(
            self._cleaned(get_latest_arrivals(arrivals, self.roles.features))
        ) as incoming:
            if self.counts.latest().tag.removeprefix(_TOTALS_PREFIX) != tag:
                deltas = self._contributions(self._replacements(incoming))
                live_versions = self._live_counts()
                if len(live_versions) > self.MAX_PENDING:
                    existing_counts = self.counts.read_parts(
                        live_versions, "rows", self.SCHEMA
                    )
                    self._write_counts(
                        deltas.unionByName(existing_counts), _TOTALS_PREFIX + tag
                    )
                    self.counts.empty_own_versions(before=live_versions[0].number)
                else:
                    self._write_counts(deltas, tag)
            self.forms.upsert(incoming, tag)

    def _replacements(self, incoming: DataFrame) -> DataFrame:
        """Return the forms superseded by `incoming` with `sign` -1, and their replacements with `sign` +1."""
        existing = self.forms.read(broadcast_if_small(incoming.select(RECORD_ID)))
        form = F.struct(*REVISION_ORDER, "withdrawn", *self.roles.features)
        previous = get_latest_per_key(existing, [RECORD_ID], REVISION_ORDER).select(
            RECORD_ID, form.alias("old")
        )
        old, new = F.col("old"), F.col("new")
        signed_pair = F.array(
            old.withField("sign", F.lit(-1)), new.withField("sign", F.lit(1))
        )
        return (
            incoming.select(RECORD_ID, form.alias("new"))
            .join(previous, RECORD_ID, "left")
            .where(old.isNull() | (new > old))
            .select(F.inline(signed_pair))
            .where(~F.col("withdrawn"))
        )

    def _contributions(self, signed_forms: DataFrame) -> DataFrame:
        sign, value = F.col("sign"), F.col("value")
        unpivoted = unpivot_features(
            signed_forms, self.roles.categorical, self.roles.continuous, keep=["sign"]
        )
        return unpivoted.where(
            F.col("category").isNotNull() | value.isNotNull()
        ).select(
            "feature",
            "category",
            sign.cast("bigint").alias("n"),
            (sign * value).cast("decimal(38,9)").alias("total"),
        )

    def _live_counts(self) -> list[Version]:
        versions = self.counts.versions()
        return versions[
            max(
                (i for i, v in enumerate(versions) if v.tag.startswith(_TOTALS_PREFIX)),
                default=0,
            ) :
        ]

    def _write_counts(self, contributions: DataFrame, tag: str) -> None:
        with self.counts.commit(tag) as version:
            _sum_contributions(contributions).write.parquet(f"{version.path}/rows")

    def _cleaned(self, forms: DataFrame) -> DataFrame:
        return cast_numerics(
            fill_categoricals(forms, self.roles.categorical), self.roles.continuous
        )


def _sum_contributions(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("feature", "category").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("total").alias("total")
    )

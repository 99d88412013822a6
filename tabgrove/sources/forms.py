"""Persisted tables maintained from the change feed of new, corrected and withdrawn forms."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgrove.functions.values import search_sorted, timestamp_ntz_literal
from tabgrove.operators.evaluation import with_probabilities
from tabgrove.operators.revisions import (
    RECORD_ID,
    REVISION_ORDER,
    upsert_arrivals,
    get_latest_arrivals,
)
from tabgrove.sources.upserts import UpsertTable
from tabgrove.sources.versions import SnapshotTable, Version, VersionedFolder

_SPAN_COL = "span"
_INITIAL_MERGE_TAG = "0"
_EPOCH = datetime(1970, 1, 1)


class RecordTable:
    """A merge-on-read table of `records`, stored under `folder`. Arrivals update only `columns`.

    The source `records` are never modified. The first merge writes a full snapshot. Later merges
    write only their own arrivals, which are applied to the snapshot at read time, and write a new
    snapshot only if `max_pending` merges are already pending. An interrupted merge leaves the table
    readable. Withdrawn records remain in snapshots as tombstones; `read` filters them out.
    """

    def __init__(
        self,
        records: DataFrame,
        folder: str,
        columns: Sequence[str],
        max_pending: int = 50,
    ):
        self.columns = columns
        self.max_pending = max_pending
        self.original = records.withColumns(
            {
                "revision": F.lit(None).cast("int"),
                "arrival_id": F.lit(None).cast("bigint"),
                "withdrawn": F.lit(False),
                "is_original": F.lit(True),
            }
        )
        self.snapshots = SnapshotTable(
            records.sparkSession, f"{folder}/snapshots", self.original.schema
        )
        self.merges = VersionedFolder(records.sparkSession, f"{folder}/merges")

    def merge(self, arrivals: DataFrame) -> None:
        """Upsert the arrivals that are newer than the stored records. Stale arrivals have no effect."""
        if not self.snapshots.exists():
            self.snapshots.replace(
                upsert_arrivals(self.original, arrivals, self.columns),
                tag=_INITIAL_MERGE_TAG,
            )
            return
        with self.merges.commit() as version:
            get_latest_arrivals(arrivals, self.columns).write.parquet(
                f"{version.path}/rows"
            )
        if len(self._pending()) > self.max_pending:
            self.snapshots.replace(self._with_withdrawn(), tag=str(version.number))

    def read(self) -> DataFrame:
        """Return the active records, each with its `change` type and the arrival that caused it."""
        change_type = (
            F.when(F.col("arrival_id").isNull(), "kept")
            .when(F.col("is_original"), "updated")
            .otherwise("inserted")
        )
        active_df = self._with_withdrawn().where(~F.col("withdrawn"))
        return active_df.withColumn("change", change_type).drop(
            "withdrawn", "is_original"
        )

    def _with_withdrawn(self) -> DataFrame:
        base_df = self.snapshots.read() if self.snapshots.exists() else self.original
        if not (pending := self._pending()):
            return base_df
        schema = base_df.select(
            RECORD_ID, *REVISION_ORDER, "withdrawn", *self.columns
        ).schema
        return upsert_arrivals(
            base_df, self.merges.read_parts(pending, "rows", schema), self.columns
        )

    def _pending(self) -> list[Version]:
        """Return the merges newer than the version recorded in the latest snapshot's tag."""
        snapshot = self.snapshots.folder.latest()
        return [
            merge
            for merge in self.merges.versions()
            if not snapshot or merge.number > int(snapshot.tag)
        ]


class CurrentScores:
    """The latest score for each active form, stored under `folder` and updated by incremental loads.

    A withdrawal replaces the form's score with a tombstone that is hidden from readers. The tombstone
    prevents a late-arriving older revision from restoring the form.
    """

    SCHEMA = (
        "record_id bigint, arrival_id bigint, revision int, withdrawn boolean, p1 double, "
        "prediction double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: Transformer,
        features: Sequence[str],
    ):
        self.table = UpsertTable(
            spark, folder, self.SCHEMA, [RECORD_ID], REVISION_ORDER
        )
        self.model = model
        self.features = features

    def load(self, arrivals: DataFrame, load_name: str) -> None:
        """Score and upsert the latest arrival of each form, unless `load_name` is already committed."""
        if load_name in self.table.finished_loads():
            return
        scored = with_probabilities(
            self.model.transform(get_latest_arrivals(arrivals, self.features))
        )
        score_cols = [
            F.when(~F.col("withdrawn"), F.col(c)).alias(c) for c in ("p1", "prediction")
        ]
        self.table.upsert(
            scored.select(
                RECORD_ID, "arrival_id", "revision", "withdrawn", *score_cols
            ),
            load_name,
        )

    def catch_up(self, arrivals: DataFrame, loads: int) -> None:
        """Load all `arrivals`, batched into time spans by `received_at`.

        The time ranges before and after previously loaded spans are each split into `loads` equal
        spans. A load's name includes its span and a checksum of its messages, so a span is reloaded
        if and only if it has new messages, however late they arrive.
        """
        received = F.col("received_at")
        edges = self._span_edges(
            *arrivals.agg(F.min(received), F.max(received)).first(), loads
        )
        df = arrivals.withColumn(
            "_micros",
            F.timestamp_diff("microsecond", timestamp_ntz_literal(_EPOCH), received),
        )
        span_no = search_sorted(
            "_micros",
            [(edge - _EPOCH) // timedelta.resolution for edge in edges],
            inclusive=True,
        )
        checksum = F.sum(F.xxhash64("arrival_id").cast("decimal(38,0)"))
        for index, count, digest in sorted(
            df.groupBy(span_no).agg(F.count("*"), checksum).collect()
        ):
            start, end = edges[index - 1 : index + 1]
            in_span = (received >= timestamp_ntz_literal(start)) & (
                received < timestamp_ntz_literal(end)
            )
            self.load(
                arrivals.where(in_span),
                f"{_SPAN_COL}_{start.isoformat()}_{end.isoformat()}_{count}_{digest}",
            )
        self.table.compact()

    def read(self) -> DataFrame:
        """Return the current scores, excluding withdrawn forms."""
        return self.table.read().where(~F.col("withdrawn")).drop("withdrawn")

    def _span_edges(
        self, min_ts: datetime | None, max_ts: datetime | None, num_spans: int
    ) -> list[datetime]:
        """Return the boundaries of the loaded spans, extended with new spans to cover `min_ts` and `max_ts`."""
        spans = [
            name.split("_")
            for name in self.table.finished_loads()
            if name.startswith(f"{_SPAN_COL}_")
        ]
        edges = {datetime.fromisoformat(end) for span in spans for end in span[1:3]}
        if min_ts is not None:
            low = min(edges, default=min_ts)
            high = max(edges, default=min_ts)
            for start, end in ((min_ts, low), (high, max_ts + timedelta.resolution)):
                if start < end:
                    edges.update(
                        start + (end - start) * step / num_spans
                        for step in range(num_spans + 1)
                    )
        return sorted(edges)

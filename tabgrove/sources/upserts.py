"""A persisted table that keeps the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabgrove.operators.grouping import get_latest_per_key
from tabgrove.sources.versions import Version, VersionedFolder

_LOAD_PREFIX = "load-"
_COMPACTED_TAG = "compacted"


class UpsertTable:
    """A merge-on-read table that keeps the row with the highest `order_by` values for each `key`.

    An upsert writes only its own rows, so its cost is independent of table size. Upserts are
    idempotent and order-independent. Rows are deduplicated at read time; `compact` materializes the
    result and runs automatically once `max_pending` upserts have accumulated.

    Rows are hash-partitioned by key into `buckets` buckets, so looking up a few keys opens only a
    few files. The bucket count must not change after the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        order_by: Sequence[str],
        max_pending: int = 50,
        buckets: int = 1,
    ):
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.key = key
        self.order = order_by
        self.max_pending = max_pending
        self.buckets = buckets

    def finished_loads(self) -> list[str]:
        """Return the names of the committed loads, in commit order."""
        tags = [version.tag for version in self.folder.versions()]
        return [tag.removeprefix(_LOAD_PREFIX) for tag in tags if tag != _COMPACTED_TAG]

    def upsert(self, df: DataFrame, load_name: str) -> None:
        """Upsert `df`, which must have at most one row per key, and record `load_name` in the same commit."""
        self._write(df, _LOAD_PREFIX + load_name)
        if len(self._live_versions()) > self.max_pending:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table with one row per key, so that reads need no deduplication.

        The files just replaced are retained for in-flight readers. Older data written by this instance is deleted.
        """
        if len(live_versions := self._live_versions()) > 1:
            self._write(self.read(), _COMPACTED_TAG)
            self.folder.empty_own_versions(before=live_versions[0].number)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in `keys_df`."""
        versions = self._live_versions()
        buckets = range(self.buckets)
        if keys_df is not None and self.buckets > 1:
            buckets = [
                bucket
                for [bucket] in keys_df.select(self._bucket()).distinct().collect()
            ]
        df = self.folder.read_partitions(
            versions, "rows", "_bucket", buckets, self.schema
        )
        if keys_df is not None:
            df = df.join(keys_df, list(self.key), "left_semi")
        return get_latest_per_key(df, self.key, self.order) if len(versions) > 1 else df

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets))

    def _live_versions(self) -> list[Version]:
        versions = self.folder.versions()
        compactions = [
            index
            for index, version in enumerate(versions)
            if version.tag == _COMPACTED_TAG
        ]
        return versions[max(compactions, default=0) :]

    def _write(self, df: DataFrame, tag: str) -> None:
        bucketed_df = df.withColumn("_bucket", self._bucket())
        if self.buckets > 1:
            bucketed_df = bucketed_df.repartition("_bucket")
        with self.folder.commit(tag) as version:
            bucketed_df.write.partitionBy("_bucket").parquet(f"{version.path}/rows")

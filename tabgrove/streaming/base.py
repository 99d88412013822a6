"""Shared query startup and message deduplication for the streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_SETTINGS_LOCK = Lock()


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoints under `folder`.

    When restarted with the same folder, a job resumes from its checkpoints without losing or
    duplicating rows. With a trigger `interval` such as "1 minute", it runs until stopped. Without
    one, it processes the available data and terminates.
    """

    # Whether a run without an interval unloads each state store on commit. Loaded stores hold native
    # memory per shuffle partition long after the run ends, starving other jobs on the executors.
    CLOSES_STORES = False

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries."""
        raise NotImplementedError

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = self.start(*streams)
        try:
            for query in queries:
                if self.interval:
                    query.processAllAvailable()
                else:
                    query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _append(self, df: DataFrame, table: str) -> StreamingQuery:
        """Append a stream to a Parquet table. The file sink commits each micro-batch exactly once."""
        return self._start(
            df.writeStream.format("parquet").option("path", self._path(table)), table
        )

    def _read_appended(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _on_each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `handler` on each micro-batch. It must be idempotent, as the last batch may be replayed."""
        return self._start(df.writeStream.outputMode(mode).foreachBatch(handler), name)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # Messages can be redelivered at any time, so state never expires and is kept on disk in RocksDB.
        defaults = {
            f"{_STATE_STORE_CONF_PREFIX}.providerClass": (
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
            ),
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
            # Otherwise each state store preallocates megabytes of disk, regardless of its size.
            f"{_STATE_STORE_CONF_PREFIX}.rocksdb.allowFAllocate": "false",
        }
        if self.CLOSES_STORES and not self.interval:
            defaults[f"{_STATE_STORE_CONF_PREFIX}.unloadOnCommit"] = "true"
        sc = self.spark.sparkContext
        if sc.master.startswith("local"):
            # Every shuffle partition opens a state store, and Spark never coalesces them.
            defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        with _SETTINGS_LOCK, _with_default_conf(self.spark, defaults):
            checkpoint = self._path(f"checkpoints/{name}")
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint)
                .start()
            )


def batch_tag(batch_id: int) -> str:
    """Return the version tag for a micro-batch, used to detect an already committed batch on replay."""
    return f"batch-{batch_id}"


def deduplicate_stream(messages: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate a stream by `id_col`, however late the duplicates arrive.

    Streaming deduplication has no map-side aggregation, so many duplicates of one message would
    all be shuffled to a single task. To avoid this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_col].to_numpy(zero_copy_only=False)
            yield batch.take(np.unique(ids, return_index=True)[1])

    return messages.mapInArrow(deduplicate_batches, messages.schema).dropDuplicates(
        [id_col]
    )


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` to unset session configs. A query copies the configs when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

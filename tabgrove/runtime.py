"""Spark runtime utilities for shared storage, bounded collects and concurrent jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 100_000

_work_root: ContextVar[str | None] = ContextVar("work_root", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a session on a single machine may leave the setting unset.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tabgrove-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for jobs with no explicit output path."""
    return (
        f"{_work_root.get() or get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint_to_shared_dir(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared directory so that later scans benefit from column pruning."""
    return _write_and_read_back(df, new_work_dir(df.sparkSession, purpose))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the shared directory and delete it on exit."""
    scratch_dir = new_work_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize_to_parquet` whose tables are deleted on exit."""
    with scratch_folder(spark, purpose) as scratch_dir:
        yield lambda df: _write_and_read_back(
            df, f"{scratch_dir}/{uuid.uuid4().hex[:12]}"
        )


@contextmanager
def scratch_work(spark: SparkSession, purpose: str) -> Iterator[None]:
    """On exit, delete every `new_work_dir` path and `materialize_to_parquet` table this thread created in the block.

    Lazy DataFrames still read those tables, so write results inside the block, to a path chosen outside it.
    """
    with scratch_folder(spark, purpose) as scratch_dir:
        token = _work_root.set(scratch_dir)
        try:
            yield
        finally:
            _work_root.reset(token)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    release_driver_memory(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. An already cached DataFrame stays cached."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def release_driver_memory(spark: SparkSession) -> None:
    """Release the driver's freed off-heap memory to the OS, like `jcmd System.trim_native_heap`.

    Compiling many distinct plans leaves freed pages resident, and they count against the driver
    container's memory limit. JVMs that do not support the command retain them.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    java, javax = spark._jvm.java, spark._jvm.javax
    mbean_name = javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    invoke_args = java.util.ArrayList(
        [mbean_name, "systemTrimNativeHeap", None, None]
    ).toArray()
    # The platform MBean implementation is private, so Py4J can only call its methods through the interface.
    methods = javax.management.MBeanServerConnection._java_lang_class.getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    with suppress(Py4JJavaError):
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), invoke_args
        )


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions, so that all cores are used."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of `df`, raising `ValueError` rather than truncating if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more."
        )
    return rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` has at most `MAX_BROADCAST_ROWS` rows, to avoid shuffling the other join side.

    Spark cannot estimate a derived table's size up front. A larger one is returned unchanged for a shuffle join.
    """
    arrow_table = df.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
        if len(arrow_table) <= MAX_BROADCAST_ROWS
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Eagerly evaluate a single-row summary so that reusing it does not trigger recomputation."""
    rows = collect_bounded(summary_df, 1, "report row")
    return create_local_df(summary_df.sparkSession, rows, summary_df.schema.toDDL())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_in_parallel(
    spark: SparkSession, work: Callable, items: Iterable, at_once: int = 4
) -> list:
    """Apply `work` to each item in a thread pool so that independent Spark jobs run concurrently."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]

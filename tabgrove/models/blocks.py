"""Cache a table on the executors as blocks of NumPy columns for iterative training.

Boosting makes up to a thousand short passes, each depending on the previous one. Query planning
would take longer than the pass itself, so training uses RDDs, as Spark ML's own estimators do.
Every step is a pure function of its block, so a lost block is recomputed exactly from a checkpoint
in the shared directory that is at most `CHECKPOINT_EVERY` steps old.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tabgrove.runtime import get_shared_dir

Block = dict[str, np.ndarray]

# A task processes one block at a time, so its memory scales with these limits, not with its block count.
MAX_BLOCK_ROWS = 100_000
MAX_BLOCK_BYTES = 16 * 2**20
BLOCKS_PER_TASK = 20
CHECKPOINT_EVERY = 20

# For blocks this small, recomputing a few steps is faster than caching after every step.
_SMALL_BLOCK_ROWS = 30_000
_CACHE_SMALL_BLOCKS_EVERY = 5

# Up to this many tasks, sum the partial results with `reduce` to avoid the shuffle in `treeReduce`.
_DIRECT_SUM_TASKS = 64


def task_count(rows: int, cores: int, visits: int = 1) -> int:
    """Return the task count: from two up to `cores` for small inputs, or a multiple of `cores` for large ones.

    `visits` is the number of times each row is processed per pass.
    """
    min_tasks = ceil(rows / (MAX_BLOCK_ROWS * BLOCKS_PER_TASK))
    if min_tasks > cores:
        return ceil(min_tasks / cores) * cores
    return max(min(2 + rows * visits // _SMALL_BLOCK_ROWS, cores), min_tasks)


def batches_to_blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Rechunk batches into tables of at most `max_rows` rows and about `max_bytes` bytes, preserving row order."""
    buffered, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        while len(batch):
            chunk = batch.slice(0, max_rows - num_rows)
            batch = batch.slice(min(max_rows - num_rows, len(batch)))
            buffered.append(chunk)
            num_rows = num_rows + len(chunk)
            num_bytes = num_bytes + chunk.nbytes
            if num_rows == max_rows or num_bytes >= max_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, num_rows, num_bytes = [], 0, 0
    if buffered:
        yield pa.Table.from_batches(buffered)


@contextmanager
def packed(
    distinct_rows: DataFrame,
    row_count: int,
    key: Sequence[str],
    pack: Callable[[pa.Table], Block],
    visits: int = 1,
) -> Iterator[RDD]:
    """Yield the rows as a cached RDD of blocks. A partition may contain several blocks.

    Rows are hash-partitioned and sorted by their unique `key`, so the partitions are balanced and
    deterministic across runs.
    """
    limits = MAX_BLOCK_ROWS, MAX_BLOCK_BYTES

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches_to_blocks(batches, *limits):
            yield pa.record_batch({"block": [pickle.dumps(pack(rows))]})

    spark = distinct_rows.sparkSession
    get_shared_dir(spark)
    blocks = (
        distinct_rows.repartition(
            task_count(row_count, spark.sparkContext.defaultParallelism, visits), *key
        )
        .sortWithinPartitions(*key)
        .mapInArrow(pack_partition, "block binary")
        .rdd.map(lambda row: pickle.loads(row.block))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        blocks.checkpoint()
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()
        _remove_checkpoint(spark, blocks)


@contextmanager
def cached_if(is_worth_it: bool, blocks: RDD) -> Iterator[RDD]:
    """Persist `blocks` for the duration of the context if `is_worth_it`, i.e. if many passes will read them."""
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK) if is_worth_it else blocks
    finally:
        if is_worth_it:
            blocks.unpersist()


class EvolvingBlocks:
    """An iteratively updated RDD of blocks with periodic caching and checkpointing. The initial RDD is unchanged."""

    def __init__(self, spark: SparkSession, start: RDD, row_count: int):
        self.spark = spark
        self.current = start
        self.task_count = start.getNumPartitions()
        is_small = row_count <= self.task_count * _SMALL_BLOCK_ROWS
        self._cache_every = _CACHE_SMALL_BLOCKS_EVERY if is_small else 1
        self._steps = 0
        self._cached: list[RDD] = []
        self._checkpointed: list[RDD] = []

    def advance(self, step: Callable[[Block], Block]) -> None:
        """Lazily apply `step` to every block. An action must evaluate it before the next call to `advance`."""
        self._release(keep=1)
        self._steps += 1
        self.current = self.current.map(step)
        if self._steps % self._cache_every == 0:
            self._cached.append(self.current.persist(StorageLevel.MEMORY_AND_DISK))
        if self._steps % CHECKPOINT_EVERY == 0:
            self.current.checkpoint()
            self._checkpointed.append(self.current)

    def total(self, map_fn: Callable[[Block], np.ndarray]) -> np.ndarray:
        """Sum `map_fn` over all blocks in a single pass. Requires at least one block."""
        partial_sums = self.current.map(map_fn)
        return (
            partial_sums.reduce(add)
            if self.task_count <= _DIRECT_SUM_TASKS
            else partial_sums.treeReduce(add)
        )

    def __enter__(self) -> "EvolvingBlocks":
        return self

    def __exit__(self, *_) -> None:
        self._release(keep=0)

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep and (
            not keep or self._checkpointed[-1].isCheckpointed()
        ):
            _remove_checkpoint(self.spark, self._checkpointed.pop(0))


def _remove_checkpoint(spark: SparkSession, blocks: RDD) -> None:
    """Delete the checkpoint that this module wrote for `blocks`. Call only once no RDD depends on it."""
    if location := blocks.getCheckpointFile():
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

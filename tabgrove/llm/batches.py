"""Vectorized helpers for Arrow text batches inside a task, avoiding a Python object per word."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A task's working memory scales with this size or with its longest text, whichever is larger.
SLICE_BYTES = 4 * 2**20
_ROW_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at `SLICE_BYTES`, unless the session already configures a limit.

    The default batch holds 10,000 texts, and the JVM and Python each keep several copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def map_batches(rows: DataFrame, func: Callable, schema: str | StructType) -> DataFrame:
    """Apply `mapInArrow` with a bounded batch size."""
    limit_arrow_batches(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `target_bytes` of `text` each. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        for start, stop in balanced_ranges(sizes, target_bytes):
            yield batch.slice(start, stop - start)
    release_task_memory()


def release_task_memory() -> None:
    """Return freed pages to the OS. Python workers outlive their tasks and would otherwise retain them."""
    pa.default_memory_pool().release_unused()
    # Releasing the system pool trims the C heap, which numpy and the tokenizers allocate from.
    pa.system_memory_pool().release_unused()


def balanced_ranges(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Partition items into contiguous ranges of similar total size, as close to `target_size` as possible."""
    offsets = lengths_to_offsets(sizes)
    num_ranges = max(round(int(offsets[-1]) / target_size), 1)
    split_points = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], num_ranges + 1)[1:-1]
    )
    return list(pairwise(np.unique([0, *split_points.tolist(), len(sizes)]).tolist()))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text within them."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array with the raw bytes of each segment of `values`."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)


class WordBatch(NamedTuple):
    """The words in a batch of texts. The words of text i are `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> WordBatch:
    """Split texts into maximal runs of non-separator bytes.

    `starts` and `ends` are byte offsets into the concatenated texts.
    """
    data, offsets = flatten_text_bytes(texts)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), np.bool_)
    continues_word = np.zeros(len(data) + 1, np.bool_)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = np.frombuffer(data.tobytes().translate(None, separators), np.uint8)
    return WordBatch(
        binary_array(word_bytes, lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each byte set in `split_mask`. Return the chunks and each text's offset into them."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return binary_array(data, chunk_offsets), np.searchsorted(chunk_offsets, offsets)


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


class WordCache:
    """Memoizes an expensive per-word function, calling it only on cache misses.

    Words are looked up in a sorted hash index, then compared in full to rule out collisions. When
    the cache exceeds `capacity` words, the newer half is evicted; frequent words tend to appear
    early and so stay cached.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1_000_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._values = compute(self._words)
        # The last entry is a sentinel that matches no word and keeps every search in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._slots = np.array([-1], np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        if (
            len(self._words) > self._capacity
            or self._words.nbytes > 32 * self._capacity
        ):
            self._keep_first(len(self._words) // 2)
        encoded = words.dictionary_encode()
        hashes = word_hashes(encoded.dictionary)
        order = np.argsort(hashes)
        slots = np.empty(len(order), np.int32)
        slots[order] = self._slots_of(encoded.dictionary.take(order), hashes[order])
        return self._values.take(slots).take(encoded.indices)

    def _slots_of(self, words: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return the cache slot of each distinct word, inserting any misses. `hashes` must be sorted ascending."""
        positions = np.searchsorted(self._hashes, hashes)
        slots = self._slots[positions]
        cached_words = self._words.take(
            pa.array(slots, mask=(slots < 0) | (self._hashes[positions] != hashes))
        )
        misses = np.flatnonzero(
            pc.not_equal(cached_words, words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        slots[misses] = len(self._words) + np.arange(len(misses))
        self._values = pa.concat_arrays(
            [self._values, self._compute(words.take(misses))]
        )
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._slots = np.insert(self._slots, positions[misses], slots[misses])
        return slots

    def _keep_first(self, count: int) -> None:
        keep_mask = self._slots < count
        self._hashes, self._slots = self._hashes[keep_mask], self._slots[keep_mask]
        self._words, self._values = self._words[:count], self._values[:count]


def cache_per_worker[T](spark: SparkSession, build: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `build` once per Python worker and caches the result.

    `build` is broadcast with its closure, so it must only capture fixed-size data such as a vocabulary.
    """
    broadcast_state = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_build() -> T:
        cache = broadcast_state.value
        if "result" not in cache:
            cache["result"] = pickle.loads(cache["build"])()
        return cache["result"]

    return get_or_build

"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate NumPy arrays take about ten times as much memory as the input text.
SLICE_BYTES = 1 << 20

# The odd number nearest to 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Longer words, such as whole paragraphs in scripts without spaces, rarely repeat.
_MAX_CACHED_WORD_LENGTH = 40
_CACHE_SLOTS = 1 << 22

_MAX_BUFFERED_ROWS = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Each batch is copied several times off-heap, and the default limit is eight times larger.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Apply `limit_arrow_batch_size` to actions in the block, then restore the session config."""
    had_limit = spark.conf.get(_BATCH_BYTES_SETTING, None) is not None
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if not had_limit:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def release_memory() -> None:
    """Release unused memory and switch Arrow to the system allocator to reuse what NumPy frees."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.default_memory_pool().release_unused()


def flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and data buffer of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def build_binary_array(offsets: np.ndarray, items: np.ndarray) -> pa.Array:
    """Build a binary array with one value per range of `items` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary_groups(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary `values` between each pair of consecutive `offsets`."""
    byte_offsets, data = flat(values)
    return build_binary_array(byte_offsets[offsets], data)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = find_run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], offsets[1:] - offsets[:-1]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range.

    Ranges are read in 8-byte chunks, and each chunk is salted with its distance from the end.
    """
    n_chunks = np.maximum((ends - starts + 7) >> 3, 1)
    positions = np.repeat(starts, n_chunks) + 8 * concat_ranges(0, n_chunks)
    remaining = (np.repeat(ends, n_chunks) - positions).astype(np.uint64)
    chunks = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)[
        positions
    ]
    chunk_hashes = splitmix64(
        (chunks << (64 - 8 * np.minimum(remaining, 8))) ^ (remaining * GOLDEN_RATIO_64)
    )
    return splitmix64(np.add.reduceat(chunk_hashes, sizes_to_offsets(n_chunks)[:-1]))


def slice_by_size(
    sizes: Sequence[int] | np.ndarray, target_size: int
) -> Iterator[slice]:
    """Return consecutive slices of about `target_size` each, exceeding it by at most one item."""
    offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    return (slice(start, stop) for start, stop in pairwise(offsets))


def slice_texts_by_bytes(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return slices of about `target_bytes` bytes each, without splitting any text."""
    return slice_by_size(np.diff(flat(texts)[0]) + 1, target_bytes)


def sum_partial_counts(
    partial_counts: Iterable[pa.Table], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts by `keys` in bounded memory. Output keys may still repeat."""

    def sum_by_key(tables: list[pa.Table]) -> pa.Table:
        value_cols = [name for name in tables[0].column_names if name not in keys]
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        sums = groups.aggregate([(name, "sum") for name in value_cols])
        return sums.rename_columns({f"{name}_sum": name for name in value_cols})

    buffered = []
    for table in partial_counts:
        buffered.append(table)
        if sum(map(len, buffered)) >= _MAX_BUFFERED_ROWS:
            buffered = [sum_by_key(buffered)]
            if 2 * len(buffered[0]) >= _MAX_BUFFERED_ROWS:
                yield from buffered.pop().to_batches(1 << 16)
    if buffered:
        yield from sum_by_key(buffered).to_batches(1 << 16)


class WorkerLocal[T]:
    """A value that is lazily initialised once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        # Each worker caches its own copy of a broadcast variable for as long as its tasks use it.
        self._slot = spark.sparkContext.broadcast([])
        self._build = factory

    def get(self) -> T:
        """Return this worker's value, building it on first access."""
        slot = self._slot.value
        if not slot:
            # Workers are reused across operators, so first release memory left by the previous one.
            release_memory()
            slot.append(self._build())
        return slot[0]


class WordCache:
    """Memoises an expensive per-word function. Hit rates are high as few words make up most text.

    The cache stores only short words, one per hash slot, and stops growing at `capacity`. By then
    it holds the frequent words, and results never depend on its contents. It is backed by a few
    flat arrays, which use less memory than a dictionary and are freed all at once.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        capacity: int = 1 << 19,
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], kind)
        self._row_at = np.full(_CACHE_SLOTS, -1, np.int32)

    def lookup(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the results for the distinct words and each input word's index into them."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary())
        offsets, data = flat(distinct)
        slots = hash_byte_ranges(data, offsets[:-1], offsets[1:]) % _CACHE_SLOTS
        rows = self._row_at[slots]
        is_hit = pc.equal(self._words.take(pa.array(rows, mask=rows < 0)), distinct)
        is_hit = is_hit.fill_null(False).to_numpy(zero_copy_only=False)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        results = [self._results.take(rows[hits])]
        if len(misses):
            results.append(self._compute(encoded.dictionary.take(misses)))
            is_cacheable = (rows[misses] < 0) & (
                np.diff(offsets)[misses] <= _MAX_CACHED_WORD_LENGTH
            )
            to_cache = np.flatnonzero(is_cacheable)[: self._capacity - len(self._words)]
            self._keep(
                slots[misses[to_cache]],
                distinct.take(misses[to_cache]),
                results[1].take(to_cache),
            )
        result_indices = np.empty(len(distinct), np.int64)
        result_indices[np.append(hits, misses)] = np.arange(len(distinct))
        return pa.concat_arrays(results), result_indices[encoded.indices.to_numpy()]

    def _keep(self, slots: np.ndarray, words: pa.Array, results: pa.Array) -> None:
        if len(slots):
            self._row_at[slots] = len(self._words) + np.arange(len(slots))
            self._words = pa.concat_arrays([self._words, words])
            self._results = pa.concat_arrays([self._results, results])

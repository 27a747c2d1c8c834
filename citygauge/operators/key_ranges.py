"""Build a compact pushdown predicate for a file scan from any number of keys or key ranges.

Ranges are half-open and stored as binary ``start`` and ``stop`` columns of UTF-8 encoded keys. In
files sorted by the key, Parquet statistics let the scan skip every row group and page outside the
predicate, and Parquet Bloom filters let single-key lookups skip those that don't contain the key.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KeyRange = tuple[bytes, bytes]

# A longer predicate would generate too much code for the JVM to compile.
MAX_PUSHED_RANGES = 32
# Up to this many ranges are merged on the driver. Larger sets are first merged on the executors.
MAX_COLLECTED_RANGES = 10_000

_KEY_PREFIX_BYTES = 128


def to_single_key_ranges(df: DataFrame, key: str) -> DataFrame:
    """Convert each row to a range that contains only its key."""
    return spans(df, key, f"concat({key}, char(0))")


def spans(df: DataFrame, start: str, stop: str, *extra_columns: str) -> DataFrame:
    """Select the non-empty ranges ``[start, stop)``, along with any `extra_columns`."""
    ranges_df = df.selectExpr(
        f"binary({start}) AS start", f"binary({stop}) AS stop", *extra_columns
    )
    return ranges_df.where("start < stop")


def build_pushdown_predicate(key: str, ranges_df: DataFrame) -> Column:
    """Build a predicate on column `key` that covers all of `ranges_df`, with few false positives."""
    return build_range_predicate(
        key, collect_merged_ranges(ranges_df, MAX_PUSHED_RANGES)
    )


def build_range_predicate(key: str, ranges: Iterable[KeyRange]) -> Column:
    """Like `build_pushdown_predicate`, for in-memory ranges. Exact up to `MAX_PUSHED_RANGES` ranges."""

    def range_to_sql(start: bytes, stop: bytes) -> str:
        low, high = (f"string(X'{bound.hex()}')" for bound in (start, stop))
        return (
            f"{key} = {low}"
            if stop == start + b"\0"
            else f"{key} >= {low} AND {key} < {high}"
        )

    return F.expr(
        " OR ".join(
            range_to_sql(*bounds) for bounds in merge_ranges(ranges, MAX_PUSHED_RANGES)
        )
        or "false"
    )


def collect_if_small(ranges_df: DataFrame) -> list[tuple] | None:
    """Collect `ranges_df`, or return None if it has more than `MAX_COLLECTED_RANGES` rows."""
    rows = ranges_df.take(MAX_COLLECTED_RANGES + 1)
    if len(rows) > MAX_COLLECTED_RANGES:
        return None
    return [
        (bytes(start), bytes(stop), *extra_values)
        for start, stop, *extra_values in rows
    ]


def collect_merged_ranges(ranges_df: DataFrame, limit: int) -> list[KeyRange]:
    """Apply `merge_ranges` to a DataFrame of any size and return at most `limit` ranges."""
    if (ranges := collect_if_small(ranges_df)) is None:
        sorted_df = (
            ranges_df.groupBy("start").agg(F.max("stop").alias("stop")).orderBy("start")
        )
        merged = sorted_df.mapInArrow(
            partial(_merge_partition_ranges, limit), ranges_df.schema
        ).toArrow()
        ranges = zip(merged["start"].to_pylist(), merged["stop"].to_pylist())
    return merge_ranges(ranges, limit)


def with_bisect_indices(
    df: DataFrame, first_keys: Sequence[bytes], **conditions: str
) -> DataFrame:
    """For each condition, add the index of the last match in the ascending `first_keys`."""
    keys_df = df.sparkSession.createDataFrame(
        pa.table({"first_keys": [first_keys]})
    ).coalesce(1)
    df = df.withColumns(
        {"_first_keys": keys_df.scalar()} | dict.fromkeys(conditions, F.lit(0))
    )
    for power in reversed(range((len(first_keys) - 1).bit_length())):
        for name, condition in conditions.items():
            next_index = f"{name} + {1 << power}"
            is_match = f"get(_first_keys, {next_index}) {condition}"
            df = df.withColumn(name, F.expr(f"if({is_match}, {next_index}, {name})"))
    return df.drop("_first_keys")


def merge_ranges(ranges: Iterable[KeyRange], limit: int) -> list[KeyRange]:
    """Merge overlapping `ranges`, then close the smallest gaps until at most `limit` ranges remain."""
    starts, stops = [], []
    for start, stop in sorted(ranges):
        if stops and start <= stops[-1]:
            stops[-1] = max(stops[-1], stop)
        else:
            starts.append(start)
            stops.append(stop)

    def gap_before(index: int) -> int:
        return _key_to_int(starts[index]) - _key_to_int(stops[index - 1])

    split_indices = sorted(
        heapq.nlargest(limit - 1, range(1, len(starts)), key=gap_before)
    )
    groups = pairwise([0, *split_indices, len(starts)])
    return [(starts[first], stops[stop - 1]) for first, stop in groups if first < stop]


def _key_to_int(key: bytes) -> int:
    return int.from_bytes(key[:_KEY_PREFIX_BYTES].ljust(_KEY_PREFIX_BYTES, b"\0"))


def _merge_partition_ranges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = []
    for batch in batches:
        batch_ranges = zip(batch["start"].to_pylist(), batch["stop"].to_pylist())
        merged = merge_ranges([*merged, *batch_ranges], limit)
    if merged:
        yield pa.record_batch(list(zip(*merged)), names=["start", "stop"])

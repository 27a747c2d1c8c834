"""A sorted, range-partitioned table that is read and rewritten by key range.

Each range is a Parquet partition, ``<table>/write=<attempt>/part=<number>``. The manifest, a small
versioned table at ``<table>/parts``, records each partition's first key and current directory. A
merge writes new directories for the affected partitions and then commits a new manifest version,
so merges are atomic for readers.

Partition boundaries are not fixed prefixes because keys are skewed: one prefix may hold a third of
all rows. An oversized partition is split at sampled keys the next time it is rewritten. The split
threshold grows with the table, up to `PART_ROWS`, so small tables also get many partitions.
"""

import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from citygauge.operators.columns import with_columns_no_pushdown
from citygauge.operators.key_ranges import (
    MAX_PUSHED_RANGES,
    with_bisect_indices,
    collect_merged_ranges,
    build_range_predicate,
    to_single_key_ranges,
)
from citygauge.session import find_paths, resolve_hadoop_path, create_empty_df
from citygauge.settings import PART_ROWS
from citygauge.sources.versioned import VersionedTable

# Cap the manifest at 8 MB of keys, since it is held on the driver and searched by every task.
# Once MAX_PARTS is reached, partitions grow instead of being split.
MAX_PARTS = 1 << 17
FIRST_KEY_BYTES = 64

# Reads are split into file scans of roughly this many partitions, each with its own key filter.
PARTS_PER_SCAN = 8
MAX_SCANS = 64

_MIN_SPLIT_ROWS = 1000
_SAMPLED_KEYS_PER_SPLIT = 32


class RangePartitionedTable:
    """A single-writer table sorted by `order`, whose first column is the string partition key."""

    def __init__(
        self, spark: SparkSession, path: str, schema_ddl: str, order: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self._fields = schema_ddl
        self._order, self._key = list(order), order[0]
        self._lists = VersionedTable(
            spark, f"{path}/parts", "first_key binary, folder string"
        )
        self._written_here: set[str] = set()

    @property
    def exists(self) -> bool:
        """Whether at least one write has been committed."""
        return self._lists.last_version() >= 0

    @cached_property
    def parts(self) -> dict[bytes, str | None]:
        """Map each partition's first key, ascending, to its relative directory (None if empty)."""
        manifest_rows = self._lists.newest().collect() if self.exists else [(b"", None)]
        return dict(
            sorted((bytes(first_key), folder) for first_key, folder in manifest_rows)
        )

    def read(self, key_ranges: DataFrame | None = None) -> DataFrame:
        """Read all rows, or those in and near `key_ranges`. Pruned partitions are never listed.

        A single filter can hold only a few ranges, so with scattered keys it would match most of
        each overlapping partition. Multiple scans, each with a filter for its own partitions,
        allow page-level data skipping.
        """
        if key_ranges is None:
            return self._rows_of(list(self.parts))
        overlapping_parts = self._parts_meeting(key_ranges)
        n_scans = min(len(overlapping_parts) // PARTS_PER_SCAN + 1, MAX_SCANS)
        scans = [self._rows_of([])]
        for scan_ranges in batched(
            collect_merged_ranges(key_ranges, n_scans * MAX_PUSHED_RANGES),
            MAX_PUSHED_RANGES,
        ):
            (start, _), (_, stop) = scan_ranges[0], scan_ranges[-1]
            scan_parts = overlapping_parts[
                bisect_right(overlapping_parts, start)
                - 1 : bisect_left(overlapping_parts, stop)
            ]
            scans.append(
                self._rows_of(scan_parts).where(
                    build_range_predicate(self._key, scan_ranges)
                )
            )
        # Block pushdown of the caller's coarser key filters, which would only bloat the scan filters.
        return with_columns_no_pushdown(
            reduce(DataFrame.union, scans), **{self._key: F.col(self._key)}
        )

    def merge(
        self, incoming_df: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that `incoming_df` affects, applying `merge_fn` to old and new rows.

        `merge_fn` may drop or modify rows, but must not introduce new keys.
        """
        if self.exists and incoming_df.isEmpty():
            return
        affected_parts = self._parts_meeting(
            to_single_key_ranges(incoming_df, self._key)
        )
        combined_df = self._rows_of(affected_parts).unionByName(incoming_df)
        old_parts = self.parts
        new_parts = dict(
            sorted(
                (
                    old_parts
                    | dict.fromkeys([*affected_parts, *self._splits(combined_df)])
                ).items()
            )
        )
        new_parts |= self._write(merge_fn(combined_df), list(new_parts))

        columns = [list(new_parts), pa.array(new_parts.values(), pa.string())]
        manifest_df = self.spark.createDataFrame(
            pa.table(columns, self._lists.schema.names)
        )
        version = self._lists.last_version() + 1
        self._lists.write(manifest_df.coalesce(1), version)
        self.parts = new_parts

        # Retain the previous version: readers that started before this merge may still need it.
        self._lists.retire(before=version - 1)
        for folder in self._written_here - {*old_parts.values(), *new_parts.values()}:
            file_system, path = resolve_hadoop_path(self.spark, f"{self.path}/{folder}")
            file_system.delete(path, True)
            self._written_here.remove(folder)

    def _rows_of(self, first_keys: Sequence[bytes]) -> DataFrame:
        folders = [
            f"{self.path}/{self.parts[key]}" for key in first_keys if self.parts[key]
        ]
        if not folders:
            return create_empty_df(self.spark, StructType.fromDDL(self._fields))
        return self.spark.read.schema(self._fields).parquet(*folders)

    def _parts_meeting(self, key_ranges: DataFrame) -> list[bytes]:
        first_keys = list(self.parts)
        if len(first_keys) == 1:
            return first_keys
        bounds_df = with_bisect_indices(
            key_ranges, first_keys, low="<= start", high="< stop"
        )
        overlapping_parts, next_index = [], 0
        for low, high in sorted(bounds_df.groupBy("low").agg(F.max("high")).collect()):
            overlapping_parts += first_keys[max(low, next_index) : high + 1]
            next_index = max(next_index, high + 1)
        return overlapping_parts

    def _splits(self, df: DataFrame) -> list[bytes]:
        """Return keys that split the oversized partitions in `df` to about half the size limit."""
        n_rows = df.count()
        max_splits = MAX_PARTS - len(self.parts)
        # A table with n partitions targets n * n rows per partition.
        target_rows = max(
            len(self.parts) ** 2, round(n_rows ** (2 / 3)), _MIN_SPLIT_ROWS
        )
        rows_per_split = max(
            min(target_rows, PART_ROWS.of(self.spark) // 2),
            n_rows // max(max_splits, 1),
            1,
        )
        if n_rows <= 2 * rows_per_split:
            return []
        stride = min(_SAMPLED_KEYS_PER_SPLIT, rows_per_split)
        keys_df = df.selectExpr(
            f"substring(binary({self._key}), 1, {FIRST_KEY_BYTES}) AS key"
        )
        sampled_df = with_bisect_indices(
            keys_df.sample(stride / rows_per_split, 0), list(self.parts), part="<= key"
        )
        part_window = Window.partitionBy("part")
        row_num = F.row_number().over(part_window.orderBy("key"))
        n_sampled = F.count("*").over(part_window)
        is_split = (
            (n_sampled > 2 * stride)
            & (row_num % stride == 0)
            & (2 * (n_sampled - row_num) >= stride)
        )
        splits_df = (
            sampled_df.withColumn("is_split", is_split).where("is_split").select("key")
        )
        return [bytes(row.key) for row in splits_df.take(max_splits)]

    def _write(self, df: DataFrame, first_keys: list[bytes]) -> dict[bytes, str]:
        """Write `df` sorted and return the directories by first key. Large partitions span tasks."""
        attempt_dir = f"write={uuid.uuid4().hex[:12]}"
        partitioned_df = with_bisect_indices(
            df, first_keys, part=f"<= binary({self._key})"
        )
        (
            partitioned_df.orderBy("part", *self._order)
            .write.partitionBy("part")
            .option(f"parquet.bloom.filter.enabled#{self._key}", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .parquet(f"{self.path}/{attempt_dir}")
        )
        written_paths = find_paths(self.spark, f"{self.path}/{attempt_dir}/part=*")
        part_ids = [int(folder.rpartition("=")[2]) for folder in written_paths]
        folders = {
            first_keys[part_id]: f"{attempt_dir}/part={part_id}" for part_id in part_ids
        }
        self._written_here.update(folders.values())
        return folders

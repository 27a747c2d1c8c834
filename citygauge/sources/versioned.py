"""Versioned output tables with atomic commits.

Each write goes to a new Parquet directory, ``<table>/commit=<version>-<attempt>``, and becomes
visible only once Spark writes its ``_SUCCESS`` marker. Nothing is overwritten, so a failed run
leaves earlier output intact, and replaying a micro-batch after a restart is idempotent.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import reduce
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from citygauge.session import (
    find_paths,
    resolve_hadoop_path,
    create_empty_df,
    new_work_dir,
    writing_unsorted,
)
from citygauge.sources.feeds import Feed

_COMMIT_PATTERN = re.compile(r"(commit=(\d+)-\w+)/_SUCCESS$")

# Estimated overhead of opening one log version, expressed as the equivalent number of bytes read.
_VERSION_BYTES = 4 << 20


class VersionedTable:
    """A single-writer table of numbered versions.

    As a snapshot table, each version replaces the previous one (see `newest`). As an append-only
    log, each version adds rows (see `since`). If `followable` is set, the writer also adds a small
    commit marker for each version to ``<table>_receipts``, which `feed` reads as a stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        followable: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._folders = self._complete_folders()
        self._written_here: set[int] = set()
        self._sizes: dict[int, int] = {}
        self._receipts = f"{path}_receipts"
        self._followable = followable
        if followable:
            file_system, folder = resolve_hadoop_path(spark, self._receipts)
            file_system.mkdirs(folder)

    def _complete_folders(self, version_prefix: str = "") -> dict[int, str]:
        markers = find_paths(
            self.spark, f"{self.path}/commit={version_prefix}*/_SUCCESS"
        )
        commits = filter(None, map(_COMMIT_PATTERN.search, markers))
        return {int(commit[2]): f"{self.path}/{commit[1]}" for commit in commits}

    def has_receipts(self) -> bool:
        """Return whether a writer has set this table up as a streamable log, even if it is empty."""
        return bool(find_paths(self.spark, self._receipts))

    def last_version(self, before: float = float("inf")) -> int:
        """Return the latest committed version below `before`, or -1 if there is none."""
        return max(
            (version for version in list(self._folders) if version < before), default=-1
        )

    def write(
        self, df: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write `df` as `version`, unless that version is already committed."""
        if version not in self._folders:
            self._commit(df, version, partition_by)
        if self._followable:
            self._leave_receipt(version)

    def _commit(self, df: DataFrame, version: int, partition_by: Sequence[str]) -> None:
        folder = f"{self.path}/commit={version:010d}-{uuid.uuid4().hex[:8]}"
        writer = df.select(*(self.schema or df.schema).names).write.partitionBy(
            *partition_by
        )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with writing_unsorted(df.sparkSession) if partition_by else nullcontext():
            writer.parquet(folder)
        self._folders[version] = folder
        self._written_here.add(version)

    def _leave_receipt(self, version: int) -> None:
        file_system, marker_path = resolve_hadoop_path(
            self.spark, f"{self._receipts}/{version:010d}.csv"
        )
        if not file_system.exists(marker_path):
            # Streams ignore hidden files, so writing one and renaming it publishes atomically.
            _, temp_path = resolve_hadoop_path(
                self.spark, f"{self._receipts}/_{uuid.uuid4().hex}"
            )
            file = file_system.create(temp_path)
            file.writeBytes(str(version))
            file.close()
            if not file_system.rename(temp_path, marker_path):
                raise OSError(f"could not write {marker_path.toString()}")

    def newest(self, before: float = float("inf")) -> DataFrame:
        """Read the latest version below `before`."""
        return self.versions(self.last_version(before))

    def since(self, start: int = 0, before: float = float("inf")) -> DataFrame:
        """Read all versions from `start` (inclusive) to `before` (exclusive)."""
        return self.versions(
            *[version for version in list(self._folders) if start <= version < before]
        )

    def versions(self, *version_ids: int) -> DataFrame:
        """Read the given versions, skipping any that do not exist."""
        folders = [
            self._folders[version]
            for version in version_ids
            if version in self._folders
        ]
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(f"no complete version under {self.path}")
            return reader.parquet(*folders).drop("commit")
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return reader.schema(self.schema).parquet(*folders).select(*self.schema.names)

    def feed(self, versions_per_batch: int | None = None) -> Feed:
        """Stream a `followable` log's committed versions in order. A version never spans batches."""

        def fetch(markers_df: DataFrame) -> DataFrame:
            version_ids = [row.version for row in markers_df.collect()]
            self._folders |= self._complete_folders(
                commonprefix([f"{v:010d}" for v in version_ids])
            )
            if missing := set(version_ids) - self._folders.keys():
                raise FileNotFoundError(
                    f"versions {sorted(missing)} of {self.path} are gone"
                )
            return self.versions(*version_ids)

        reader = self.spark.readStream.schema("version bigint")
        if versions_per_batch:
            reader = reader.option("maxFilesPerTrigger", versions_per_batch)
        return Feed(reader.csv(self._receipts), fetch)

    def sizes(self, start: int) -> list[int]:
        """Return the size in bytes of each version from `start` onward."""
        version_ids = [version for version in list(self._folders) if version >= start]
        for version in set(version_ids) - set(self._sizes):
            file_system, folder = resolve_hadoop_path(
                self.spark, self._folders[version]
            )
            self._sizes[version] = file_system.getContentSummary(folder).getLength()
        return [self._sizes[version] for version in version_ids]

    def retire(self, before: int) -> None:
        """Delete superseded versions below `before`, but only those written by this instance."""
        for version in sorted(self._written_here):
            if version < before:
                file_system, folder = resolve_hadoop_path(
                    self.spark, self._folders.pop(version)
                )
                file_system.delete(folder, True)
                self._written_here.remove(version)


class UpsertTable:
    """A keyed merge-on-read table that a stream can update without a rewrite per micro-batch.

    Each batch only appends its rows to a change log. The log is compacted into a new snapshot once
    it outgrows the current one, which bounds write amplification. A snapshot's version is the ID
    of the first batch it does not include. ``merge_fn(stored, changes)`` must give the same result
    whether changes are applied at once or batch by batch. `initial` is the table's initial content.
    """

    def __init__(
        self,
        snapshots: VersionedTable,
        changes: VersionedTable,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        initial: DataFrame | None = None,
        min_log_versions: int = 10,
    ):
        self._snapshots = snapshots
        self._changes = changes
        self._merge = merge_fn
        self._initial = initial
        self._min_log_versions = min_log_versions

    def start(self) -> None:
        """Write the initial content as the first snapshot, unless a snapshot already exists."""
        if self._initial is not None and self._snapshots.last_version() < 0:
            self._snapshots.write(self._initial, 0)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Reapplying the same batch is a no-op."""
        self.start()
        self._changes.write(changes_df, batch_id)

        prev_version = self._snapshots.last_version()
        log_costs = [
            size + _VERSION_BYTES for size in self._changes.sizes(prev_version)
        ]
        if len(log_costs) >= self._min_log_versions and sum(log_costs) >= sum(
            self._snapshots.sizes(prev_version)
        ):
            self._snapshots.write(self.read(before=batch_id + 1), batch_id + 1)
            self._snapshots.retire(before=prev_version)
            self._changes.retire(before=prev_version)

    def read(self, before: float = float("inf")) -> DataFrame:
        """Read the current state, or pass the latest batch ID as `before` for the state prior to it."""
        version = self._snapshots.last_version(before + 1)
        is_initial = version < 0 and self._initial is not None
        df = self._initial if is_initial else self._snapshots.versions(version)
        if self._changes.last_version(before) >= max(version, 0):
            df = self._merge(df, self._changes.since(version, before))
        return df.select(*self._snapshots.schema.names)

    def unmerged(self) -> DataFrame:
        """Scan the latest snapshot and later changes without merging, keeping superseded rows."""
        version = self._snapshots.last_version()
        changes_df = self._changes.since(version).select(*self._snapshots.schema.names)
        return changes_df.union(
            self._snapshots.versions(version).select(changes_df.columns)
        )

    def changes_of(self, batch_id: int) -> DataFrame:
        """Return the rows that the latest batch, `batch_id`, appended to the change log."""
        return self._changes.versions(batch_id)


class Output:
    """A batch job's output directory. Defaults to a new directory in the shared work area."""

    def __init__(self, spark: SparkSession, folder: str | None):
        self.spark = spark
        self.folder = folder or new_work_dir(spark, "output")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically replace the content of table `name` with `df`, and read it back."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}", df.schema)
        table.write(df, table.last_version() + 1, partition_by)
        return table.newest()

    def publish_part(
        self, name: str, part: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace one part of table `name`, leaving its other parts unchanged."""
        return self.publish(f"{name}/part-{part}", df, partition_by)

    def read(self, name: str) -> DataFrame:
        """Read the latest published version of table `name`, or of each of its parts."""
        path = f"{self.folder}/{name}"
        parts = [
            VersionedTable(self.spark, part_path)
            for part_path in find_paths(self.spark, f"{path}/part-*")
        ]
        committed_parts = [part for part in parts if part.last_version() >= 0]
        dfs = [
            table.newest()
            for table in committed_parts or [VersionedTable(self.spark, path)]
        ]
        return reduce(DataFrame.unionByName, dfs)

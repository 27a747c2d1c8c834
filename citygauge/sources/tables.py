"""Readers for input tables: ``<table>.parquet`` files or directories, or the output of other jobs."""

from collections.abc import Sequence
from functools import cached_property, partial
from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors as sector_groups
from citygauge.operators.archive import (
    CELL_VERSION_KEYS,
    ENTRY_FIELDS,
    cells_to_entries,
    entries_to_cells,
)
from citygauge.operators.configuration import CONFIG_ITEMS, ConfigurationHistory
from citygauge.operators.joins import lookup
from citygauge.operators.latest_store import MEMBER_LOG_FIELDS, SET_KEYS, merge_members
from citygauge.operators.packets import IS_MEASURED, PacketLog, Routes, explode_samples
from citygauge.operators.quality import parse_rules
from citygauge.schemas import INPUT_TABLES
from citygauge.session import find_paths
from citygauge.sources.bucketed import BucketedTable
from citygauge.sources.feeds import Feed, union_feeds
from citygauge.sources.ranged import RangePartitionedTable
from citygauge.sources.versioned import UpsertTable, VersionedTable

# Jobs append to these tables and overwrite all others.
_APPEND_ONLY_TABLES = ("packets",)


class Tables:
    """Reads tables with their declared schemas from one or more comma-separated directories.

    Each table is read from the first directory that contains it. Within a directory, a table
    written by a job takes precedence over ``<name>.parquet``. This lets one job's output be
    another's input, and lets a job update its own input in place.
    """

    def __init__(self, spark: SparkSession, data_dirs: str):
        self.spark = spark
        self.folders = [folder.rstrip("/") for folder in str(data_dirs).split(",")]

    def read(self, name: str) -> DataFrame:
        """Read the current state of a table, including only committed writes."""
        table = self._locate(name)
        if archive := _find_archive(table):
            return entries_to_cells(archive.read()).select(table.schema.names)
        if not _table_exists(table):
            return self.spark.read.schema(table.schema).parquet(f"{table.path}.parquet")
        if name == "latest_members":
            return _read_live_store(
                BucketedTable(self.spark, table.path, table.schema, SET_KEYS)
            )
        return table.since() if name in _APPEND_ONLY_TABLES else table.newest()

    def feed(self, name: str, files_per_batch: int | None = None) -> Feed:
        """Stream a table: its files in arrival order, or its commits in order if a job wrote it.

        Each commit counts as one file toward `files_per_batch`.
        """
        table = self._locate(name)
        if _table_exists(table):
            return table.feed(files_per_batch)
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a plain path to a single file; a glob matches a file or directory.
        return Feed(reader.parquet(f"{table.path}.{{parquet}}"))

    def packet_feed(
        self, sectors: Sequence[str], files_per_batch: int | None = None
    ) -> Feed:
        """Stream the packets of the given sectors."""
        packets = self.feed("packets", files_per_batch)
        return packets.then(methodcaller("where", self.routes.reads(sectors)))

    def topic_feed(
        self, sectors: Sequence[str], files_per_batch: int | None = None
    ) -> Feed:
        """Stream the given sectors' packets from one source per topic, each with its own offsets."""
        topic_filters = [
            methodcaller("where", F.col("topic") == t)
            for t in self.routes.topics(sectors)
        ]
        return union_feeds(
            *[
                self.feed("packets", files_per_batch).then(topic_filter)
                for topic_filter in topic_filters
            ]
        )

    def _locate(self, name: str) -> VersionedTable:
        for folder in self.folders:
            table = VersionedTable(self.spark, f"{folder}/{name}", INPUT_TABLES[name])
            parquet_paths = find_paths(self.spark, f"{table.path}.parquet")
            if parquet_paths or _table_exists(table) or _find_archive(table):
                return table
        raise FileNotFoundError(f"no table {name} in {' or '.join(self.folders)}")

    @cached_property
    def routes(self) -> Routes:
        """The mapping between sectors and the topics they consume."""
        return Routes.load(self.read("topic_routes"))

    def packet_log(self, sectors: Sequence[str] = sector_groups.ALL) -> PacketLog:
        """Return the stored packets of the given sectors."""
        return PacketLog(self.read("packets"), self.routes, sectors)

    def configuration(
        self,
        sectors: Sequence[str] = sector_groups.ALL,
        items: Sequence[str] = CONFIG_ITEMS,
    ) -> ConfigurationHistory:
        """Return the configuration history of the given sectors, restricted to `items`."""
        excluded_sectors = [
            sector for sector in sector_groups.ALL if sector not in sectors
        ]
        changes_df = self.read("config_changes").where(
            ~F.col("sector").isin(excluded_sectors)
        )
        return ConfigurationHistory.from_changes(changes_df).only(items)

    def configured_packets(
        self,
        sectors: Sequence[str] = sector_groups.ALL,
        items: Sequence[str] = CONFIG_ITEMS,
    ) -> DataFrame:
        """Return the given sectors' valid packets, each joined to its effective configuration."""
        return self.configuration(sectors, items).attach(self.packet_log(sectors))

    def stored_members(self, sectors: Sequence[str] = sector_groups.ALL) -> DataFrame:
        """Return the latest-samples store for the given sectors, before the packets are applied."""
        members_df = self.read("latest_members")
        return members_df.where(members_df.sector.isin(*sectors))

    def archive_entries(self, key_ranges: DataFrame | None = None) -> DataFrame:
        """Read the archive entries, pruning partitions by `key_ranges` if a job wrote the archive."""
        archive = _find_archive(self._locate("archive_cells"))
        return (
            archive.read(key_ranges)
            if archive
            else cells_to_entries(self.read("archive_cells"))
        )

    def quality_rules(self) -> DataFrame:
        """Return the quality rule for each bridge location."""
        return parse_rules(self.read("quality_docs"))

    def ruled_readings(self, *rule_columns: str) -> DataFrame:
        """Join bridge readings to their location's `rule_columns`, dropping rows where any is null."""
        log = self.packet_log(["bridge"])
        rules_df = self.quality_rules().select("location_id", *rule_columns).dropna()
        measured_df = log.sound.where(IS_MEASURED)
        return explode_samples(
            lookup(measured_df, rules_df, log.by_arrival("location_id"))
        )


def open_archive(spark: SparkSession, folder: str) -> RangePartitionedTable:
    """Return the archive table in `folder`, which may not have been written yet."""
    return RangePartitionedTable(
        spark, f"{folder}/archive_cells", ENTRY_FIELDS, CELL_VERSION_KEYS
    )


def _find_archive(table: VersionedTable) -> RangePartitionedTable | None:
    folder, _, name = table.path.rpartition("/")
    archive = open_archive(table.spark, folder) if name == "archive_cells" else None
    return archive if archive and archive.exists else None


def _table_exists(table: VersionedTable) -> bool:
    return table.last_version() >= 0 or table.has_receipts()


def _read_live_store(snapshots: VersionedTable) -> DataFrame:
    """Merge the latest store snapshot with the monitor's change log, at the logged store length."""
    change_log = VersionedTable(
        snapshots.spark, f"{snapshots.path}_changes", MEMBER_LOG_FIELDS
    )
    store_length = (
        change_log.since(snapshots.last_version()).agg(F.max("store_length")).first()[0]
    )
    return UpsertTable(
        snapshots, change_log, partial(merge_members, length=store_length)
    ).read()

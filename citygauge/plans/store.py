"""Batch maintenance of the store that holds each sensor's latest samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.operators.latest_store import (
    SET_KEYS,
    MemberBuilder,
    repartition_by_bucket,
    read_members,
)
from citygauge.operators.monitoring import Monitor
from citygauge.schemas import SENSOR_KEY
from citygauge.session import run_concurrently
from citygauge.sources.bucketed import BucketedTable
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output


def latest_store_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the gas, heat and drain samples into the stored sets and write ``latest_members``.

    The other sectors' sets are written unchanged. Returns the merged sets, with members ranked
    newest first. The merge is idempotent.
    """
    return _merge_store(
        Tables(spark, data_dir), sectors.BANDED, Output(spark, output_dir)
    )


def latest_store_merge_cleaned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the cleaned bridge, water and legacy samples and write ``latest_members``.

    Works like `latest_store_merge`, but applies despiking and zero-offset correction, and stores
    only each sample's first value.
    """
    return _merge_store(
        Tables(spark, data_dir), sectors.RINGED, Output(spark, output_dir)
    )


def latest_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each sensor's stored set as an ordered series of timestamps and values.

    ``seq_no`` numbers the members oldest first. Fields that aren't plain numbers become null. When
    reading a monitor's output directory, the result includes every batch the monitor has completed.
    """
    return read_members(Tables(spark, data_dir).read("latest_members"))


def publish_store(
    merged: DataFrame,
    merged_sectors: Sequence[str],
    tables: Tables,
    output: Output,
    n_buckets: int,
) -> DataFrame:
    """Write the full store, bucketed by sensor: `merged` plus the other sectors from `tables`."""
    unchanged = tables.read("latest_members").where(
        ~F.col("sector").isin(*merged_sectors)
    )
    members = merged.unionByName(
        repartition_by_bucket(unchanged, n_buckets), allowMissingColumns=True
    )
    members = members.select(*SENSOR_KEY, "member_text", "score_ms", "rank_no")
    path = f"{output.folder}/latest_members"
    table = BucketedTable(output.spark, path, members.schema, SET_KEYS, n_buckets)
    table.write(members, table.last_version() + 1)
    return table.newest()


def _merge_store(
    tables: Tables, sector_names: Sequence[str], output: Output
) -> DataFrame:
    member_builder = MemberBuilder(tables.stored_members(sector_names))
    packet_log = tables.packet_log(sector_names)
    # The store needs no thresholds; only despiking and zero-offset correction use the settings.
    config_items = (
        ["settings", "status"]
        if set(sector_names) & set(sectors.RINGED)
        else ["status"]
    )
    monitor, n_buckets, _ = run_concurrently(
        tables.spark,
        lambda: Monitor(packet_log, tables.configuration(sector_names, config_items)),
        lambda: member_builder.n_buckets(packet_log.arrivals.n_tasks),
        member_builder.overrated,
    )
    merged = member_builder.merged(monitor.to_store(), packet_log.arrivals.n_tasks)
    published = publish_store(merged, sector_names, tables, output, n_buckets)
    return published.where(published.sector.isin(*sector_names))

"""Backfill of the monitors' outputs from stored packets, after an outage or a code change."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.functions.clock import DAY_MS, to_utc_date
from citygauge.operators.latest_store import MemberBuilder
from citygauge.operators.monitoring import Monitor
from citygauge.operators.packets import PacketLog
from citygauge.plans.store import publish_store
from citygauge.sectors import ALL, BANDED, RINGED
from citygauge.session import run_concurrently, materialize, get_max_open_files
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output


def city_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sectors: Sequence[str] = ALL,
) -> DataFrame:
    """Replay all packets with their point-in-time configuration, and summarize the output.

    Writes ``details``, partitioned by output topic and day, ``latest_members`` and
    ``quarantined_packets``. A run overwrites the data for `sectors` and preserves the rest.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    city_log = tables.packet_log(list(dict.fromkeys(sectors)))
    other_sectors = [sector for sector in ALL if sector not in sectors]
    invalid_packets, n_tasks, high_fanout_sectors = run_concurrently(
        spark,
        lambda: materialize(
            city_log.quarantined().where(~city_log.routes.reads(other_sectors))
        ),
        lambda: city_log.arrivals.n_tasks,
        lambda: _find_high_fanout_sectors(city_log),
    )

    def replay_sector(sector: str) -> tuple[DataFrame, DataFrame]:
        log = tables.packet_log([sector])
        if sector in BANDED:
            # No despiker materializes these packets, so each output would rescan all sectors.
            log = PacketLog(materialize(log.sound), log.routes, [sector])
        repartition = (
            partial(_repartition_by_topic_and_day, log)
            if sector in high_fanout_sectors
            else None
        )
        monitor = Monitor(log, tables.configuration([sector]), watch=repartition)
        details = monitor.details().withColumn("rtime_day", to_utc_date("rtime"))
        written = output.publish_part(
            "details", sector, details, ["out_topic", "rtime_day"]
        )
        quarantined = invalid_packets.where(log.routes.reads([sector]))
        output.publish_part("quarantined_packets", sector, quarantined)
        return written, monitor.to_store()

    results = run_concurrently(
        spark, *[partial(replay_sector, sector) for sector in city_log.sectors]
    )
    written, samples = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
    previous_tables = Tables(spark, f"{output.folder},{data_dir}")
    member_builder = MemberBuilder(tables.stored_members(sectors))
    merged = member_builder.merged(samples, n_tasks)
    publish_store(
        merged, sectors, previous_tables, output, member_builder.n_buckets(n_tasks)
    )
    unrouted = invalid_packets.where(~tables.routes.reads(ALL))
    output.publish_part("quarantined_packets", "unrouted", unrouted)
    return written.groupBy("sector", "out_topic", "rtime_day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.expr("count_if(alarm_level > 0) AS n_raised"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
    )


def _find_high_fanout_sectors(log: PacketLog) -> set[str]:
    """Return the despiked sectors whose output partitions may reach a task's open file limit.

    A despiker partitions packets by sensor, so each task writes to every topic and day. A task
    that hits the limit falls back to sorting its remaining details, each with a copy of its header.
    """
    topic_days = F.count_distinct("topic", F.expr(f"rtime div {DAY_MS}"))
    counts = (
        log.routed.where(log.routes.reads(RINGED)).groupBy("sector").agg(topic_days)
    )
    # Each topic and day may have both processed and alarm details.
    return {
        sector
        for sector, n in counts.collect()
        if 2 * n >= get_max_open_files(counts.sparkSession)
    }


def _repartition_by_topic_and_day(log: PacketLog, despiked: DataFrame) -> DataFrame:
    """Range-partition `despiked` packets into balanced tasks with few topics and days each."""
    return despiked.repartitionByRange(
        log.arrivals.n_tasks, "topic", "rtime", "packet_id"
    )

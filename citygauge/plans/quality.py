"""The four data quality checks for stored bridge packets, and the reports derived from them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.functions.clock import DAY_MS, to_utc_date
from citygauge.operators.joins import DimensionTable
from citygauge.operators.quality import QualityChecks, find_malformed_documents
from citygauge.session import run_concurrently
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output

WORST_LOCATIONS_PER_BRIDGE = 3

_VIOLATIONS = ("n_incomplete", "n_out_of_range", "n_untimely", "n_interruptions")


def quality_config_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed rule per location to ``quality_rules``.

    Malformed documents are written to ``quarantined_documents``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    malformed_docs = find_malformed_documents(tables.read("quality_docs"))
    rules, _ = run_concurrently(
        spark,
        lambda: output.publish("quality_rules", tables.quality_rules()),
        lambda: output.publish("quarantined_documents", malformed_docs),
    )
    return rules


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bridge packets whose sample count is not one second's worth at the location's rate.

    ``count_differs`` is the direct comparison. ``coarse_differs`` is the older integer-based check,
    which misses most short packets but is kept for comparison with earlier reports.
    """
    return _load_quality_checks(spark, data_dir).completeness()


def quality_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bridge samples outside their instrument's range, with the count per packet.

    Only a sample's first value is checked, and the limits are inclusive.
    """
    return _load_quality_checks(spark, data_dir).range_violations()


def quality_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bridge samples received over ten seconds late or over five seconds early.

    ``delay_ms`` is measured from the sample's event time to its packet's arrival at the collector.
    Locations without a valid range are skipped.
    """
    return _load_quality_checks(spark, data_dir).timeliness()


def quality_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List signal interruptions between consecutive packets for each bridge location.

    An interruption is a gap of more than one sample interval between a packet's last sample and the
    first sample of the next packet to arrive. For gaps that late packets never filled, see
    `location_availability`.
    """
    return _load_quality_checks(spark, data_dir).interruptions()


def quality_unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bridge locations that are skipped by some or all checks because they have no valid rule.

    Their absence from the violation tables could otherwise be mistaken for good quality. Packets
    without a location are grouped into one row.
    """
    unchecked = _load_quality_checks(spark, data_dir).unchecked()
    return unchecked.groupBy("location_id", "reason").agg(
        F.count("*").alias("n_packets"),
        F.count_distinct("sensor_id").alias("n_sensors"),
        F.min("polled_ms").alias("first_ms"),
        F.max("polled_ms").alias("last_ms"),
    )


def quality_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``quality_cube``: violations by bridge, monitoring code and day, with all subtotals.

    ``rolled`` is the grouping ID, a bitmask of the dimensions that a row aggregates over: 4 for
    bridge, 2 for monitoring code and 1 for day.
    """
    dimensions = ("bridge_id", "monitoring_code", "rtime_day")
    packets = (
        _load_quality_checks(spark, data_dir)
        .tallies()
        .withColumn("rtime_day", to_utc_date("rtime"))
    )
    # Pre-aggregate by location and day, because the cube expands each input row eight times.
    daily_counts = packets.groupBy(*dimensions, "location_id").agg(
        F.count("*").alias("packets"),
        F.expr("count_if(NOT flawed) AS clean"),
        *[F.sum(name).alias(name) for name in ("n_samples", *_VIOLATIONS)],
    )
    cube = daily_counts.cube(*dimensions).agg(
        F.sum("packets").alias("n_packets"),
        F.sum("n_samples").alias("n_samples"),
        F.count_distinct("location_id").alias("n_locations"),
        *[F.sum(name).alias(name) for name in _VIOLATIONS],
        F.expr("sum(clean) / sum(packets) AS clean_share"),
        F.grouping_id().cast("int").alias("rolled"),
    )
    return Output(spark, output_dir).publish(
        "quality_cube", cube.selectExpr("rolled", "* EXCEPT (rolled)")
    )


def quality_worst_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each bridge's top three locations by flawed packet count, to prioritize maintenance.

    A packet is flawed if it fails any check, and is counted once. On a tie, the location with fewer
    total packets ranks first.
    """
    rank_window = Window.partitionBy("bridge_id").orderBy(
        F.desc("n_flawed"), "n_packets", "location_id"
    )
    return (
        _load_quality_checks(spark, data_dir)
        .tallies()
        .groupBy("bridge_id", "location_id", "equipment_name")
        .agg(F.count_if("flawed").alias("n_flawed"), F.count("*").alias("n_packets"))
        .where("bridge_id IS NOT NULL AND n_flawed > 0")
        .withColumn("rank_no", F.row_number().over(rank_window))
        .where(f"rank_no <= {WORST_LOCATIONS_PER_BRIDGE}")
        .select(
            "bridge_id",
            "rank_no",
            "location_id",
            "equipment_name",
            "n_flawed",
            "n_packets",
        )
    )


def location_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily signal coverage for each bridge location, including late packets.

    Each reading covers one sample interval starting at its timestamp, clipped at midnight UTC.
    """
    tables = Tables(spark, data_dir)
    series = (
        tables.packet_log(["bridge"])
        .by_sample_time("location_id")
        .apart_by("sample_day")
    )
    intervals = tables.ruled_readings("frequency_ms").select(
        "location_id",
        to_utc_date("time_ms").alias("sample_day"),
        *series.order,
        F.expr(
            f"time_ms + least(frequency_ms, {DAY_MS} - time_ms % {DAY_MS}) AS end_ms"
        ),
    )
    return (
        series.max_before(intervals, covered_to=F.col("end_ms"))
        .groupBy("location_id", "sample_day")
        .agg(
            F.expr("sum(end_ms - greatest(time_ms, covered_to)) AS covered_ms"),
            F.expr("1 + count_if(time_ms > covered_to) AS n_stretches"),
            F.expr("greatest(0, max(time_ms - covered_to)) AS longest_gap_ms"),
        )
    )


def _load_quality_checks(spark: SparkSession, data_dir: str) -> QualityChecks:
    tables = Tables(spark, data_dir)
    return QualityChecks(
        tables.packet_log(["bridge"]), DimensionTable(tables.quality_rules())
    )

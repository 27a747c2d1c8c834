"""Reports on sensor data delivery: clock skew, latency, ordering, volume and inactivity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.functions.clock import DAY_MS, HOUR_MS, floor_to, to_utc_date
from citygauge.operators.configuration import ConfigurationHistory
from citygauge.operators.latest_store import flag_clock_skew
from citygauge.operators.quality import MAX_DELAY_MS, MIN_DELAY_MS
from citygauge.operators.routing import IS_ENABLED
from citygauge.operators.statistics import QUANTILE_ACCURACY, median_and_spread
from citygauge.schemas import ARRIVAL_ORDER, SENSOR_KEY
from citygauge.session import materialize
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output

SILENCE_THRESHOLD_MS = DAY_MS
# A sensor is a heavy hitter if it sends at least 1 / HEAVY_HITTER_DIVISOR of an hour's samples.
HEAVY_HITTER_DIVISOR = 50
DELAY_QUANTILES = {
    "p50_ms": 0.5,
    "p75_ms": 0.75,
    "p95_ms": 0.95,
    "p99_ms": 0.99,
    "p999_ms": 0.999,
}
# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per sensor, the samples that the latest-samples store would reject for clock skew.

    Skew is a sample's event time minus its polling time. All samples in valid packets are included,
    regardless of sensor status.
    """
    samples = Tables(spark, data_dir).packet_log().samples()
    return (
        flag_clock_skew(samples)
        .groupBy(*SENSOR_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if("is_ahead").alias("n_ahead"),
            F.count_if("is_behind").alias("n_behind"),
            F.min("skew_ms").alias("min_skew_ms"),
            F.max("skew_ms").alias("max_skew_ms"),
        )
    )


def terminal_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each terminal's daily clock offset to distinguish clock errors from slow delivery.

    A clock error shifts the median lag, whereas a slow network increases its spread.
    """
    packets = (
        Tables(spark, data_dir).packet_log().sound.where("terminal_id IS NOT NULL")
    )
    lags = packets.select(
        "terminal_id",
        to_utc_date("rtime").alias("rtime_day"),
        F.expr("rtime - array_max(entries.time_ms) AS lag_ms"),
    )
    return median_and_spread(lags, ["terminal_id", "rtime_day"], "lag_ms").selectExpr(
        "terminal_id",
        "rtime_day",
        "n AS n_packets",
        "median AS median_lag_ms",
        "spread AS spread_ms",
        f"""CASE WHEN median < {MIN_DELAY_MS} THEN 'ahead'
                 WHEN median > {MAX_DELAY_MS} THEN 'behind'
                 ELSE 'ok' END AS verdict""",
    )


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles from event time to polling time, per topic and day.

    The count, minimum and maximum are exact. The percentiles come from a bounded-size sketch, so
    memory use does not grow with topic volume.
    """
    samples = Tables(spark, data_dir).packet_log().samples()
    quantiles = F.percentile_approx(
        "delay_ms", list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        samples.withColumn("delay_ms", F.expr("polled_ms - time_ms"))
        .groupBy("topic", to_utc_date("polled_ms").alias("poll_day"))
        .agg(
            F.count("*").alias("n_samples"),
            F.min("delay_ms").alias("min_ms"),
            F.max("delay_ms").alias("max_ms"),
            *[quantiles[i].alias(name) for i, name in enumerate(DELAY_QUANTILES)],
        )
    )


def out_of_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late readings, duplicate timestamps and conflicting values for each sensor.

    A reading is late if it arrives after one with a later event time. A conflict is a timestamp
    with more than one distinct value.
    """
    packet_log = Tables(spark, data_dir).packet_log()
    readings = packet_log.readings().select(
        "sensor_id", *ARRIVAL_ORDER, "pos", "time_ms", "v"
    )
    series = packet_log.by_arrival("sensor_id").then_by("pos")
    per_timestamp = (
        series.max_before(readings, newest_ms=F.col("time_ms"))
        .groupBy("sensor_id", "time_ms")
        .agg(
            F.count("*").alias("n"),
            F.expr("count_if(time_ms < newest_ms) AS late"),
            F.expr("max(newest_ms - time_ms) AS lateness_ms"),
            F.expr("min(v) < max(v) AS conflicts"),
        )
    )
    return per_timestamp.groupBy("sensor_id").agg(
        F.sum("n").alias("n_readings"),
        F.sum("late").alias("n_late"),
        F.expr("greatest(0, max(lateness_ms)) AS max_lateness_ms"),
        F.expr("sum(n - 1) AS n_repeats"),
        F.count_if("conflicts").alias("n_conflicts"),
    )


def sensor_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sensor's location history (SCD type 2) from the packet headers.

    Returns one row per run of consecutive packets from the same location. ``to_ms`` is the start of
    the next run, or null for the current location.
    """
    packet_log = Tables(spark, data_dir).packet_log()
    series = packet_log.by_arrival("sensor_id")
    packets = packet_log.sound.select("sensor_id", *ARRIVAL_ORDER, "location_id")
    packets = series.runs(
        packets.where("location_id IS NOT NULL"), F.col("location_id")
    )
    return (
        series.following(packets, next_ms=F.col("polled_ms"))
        .groupBy("sensor_id", F.col("run_no").alias("stay_no"), "location_id")
        .agg(
            F.min("polled_ms").alias("from_ms"),
            F.max("polled_ms").alias("last_seen_ms"),
            F.expr("if(any(next_ms IS NULL), NULL, max(next_ms)) AS to_ms"),
            F.count("*").alias("n_packets"),
        )
    )


def silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enabled sensors that have sent no valid packets for more than a day.

    The interruption check misses these because it only fires when the next packet arrives.
    """
    tables = Tables(spark, data_dir)
    as_of_ms = tables.read("packets").agg(F.max("polled_ms")).scalar()
    effective_changes = tables.read("config_changes").where(
        F.col("changed_ms") <= as_of_ms
    )
    statuses = (
        ConfigurationHistory.from_changes(effective_changes)
        .current()
        .select(*SENSOR_KEY, "status")
    )
    packets_by_sensor = tables.packet_log().sound.groupBy(*SENSOR_KEY)
    return (
        packets_by_sensor.agg(
            F.max(F.struct(*ARRIVAL_ORDER, "location_id")).alias("last")
        )
        .withColumn("silent_ms", as_of_ms - F.col("last.polled_ms"))
        .where(f"silent_ms > {SILENCE_THRESHOLD_MS}")
        .join(statuses, list(SENSOR_KEY), "left")
        .where(IS_ENABLED)
        .selectExpr(
            *SENSOR_KEY,
            "last.packet_id AS last_packet_id",
            "last.polled_ms AS last_polled_ms",
            "last.location_id",
            "status",
            "silent_ms",
        )
    )


def heavy_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the heavy hitters: sensors that send 2% or more of an hour's samples.

    Partial aggregation leaves so few rows that the counts are exact at no extra cost.
    """
    packets = Tables(spark, data_dir).packet_log().sound
    per_sensor = packets.groupBy(
        floor_to("polled_ms", HOUR_MS).alias("hour_ms"), "sensor_id"
    )
    per_sensor = materialize(
        per_sensor.agg(F.sum(F.size("entries")).alias("approx_samples"))
    )
    per_hour = per_sensor.groupBy("hour_ms").agg(
        F.sum("approx_samples").alias("hour_samples")
    )
    # At most HEAVY_HITTER_DIVISOR sensors can reach the threshold, so drop the rest before the join.
    rank_window = Window.partitionBy("hour_ms").orderBy(F.desc("approx_samples"))
    return (
        per_sensor.withColumn("place", F.row_number().over(rank_window))
        .where(f"place <= {HEAVY_HITTER_DIVISOR}")
        .join(per_hour, "hour_ms")
        .where(f"approx_samples * {HEAVY_HITTER_DIVISOR} >= hour_samples")
        .select("hour_ms", "sensor_id", "hour_samples", "approx_samples")
    )


def active_sensor_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct active sensors per sector by hour, by day and overall.

    Writes a HyperLogLog sketch per sector and hour to ``sensor_sketches``. Longer periods are
    computed by merging the hourly sketches, without rescanning the packets.
    """
    packets = Tables(spark, data_dir).packet_log().sound
    hourly_sketches = (
        packets.groupBy(*SENSOR_KEY, floor_to("polled_ms", HOUR_MS).alias("hour_ms"))
        .count()
        .groupBy("sector", "hour_ms")
        .agg(
            F.sum("count").alias("n_packets"),
            F.hll_sketch_agg(F.xxhash64("sensor_id"), SKETCH_PRECISION).alias("sketch"),
        )
    )
    published = Output(spark, output_dir).publish("sensor_sketches", hourly_sketches)
    periods = {
        "hour": F.col("hour_ms"),
        "day": floor_to("hour_ms", DAY_MS),
        "all": F.expr("0L"),
    }
    return (
        published.withColumns(periods)
        .unpivot(["sector", "n_packets", "sketch"], list(periods), "grain", "period_ms")
        .groupBy("sector", "grain", "period_ms")
        .agg(
            F.sum("n_packets").alias("n_packets"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_sensors"),
        )
    )

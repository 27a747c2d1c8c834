"""Summary statistics and diagnostics for sensor signals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    floor_to,
    to_utc_date,
)
from citygauge.operators.joins import lookup
from citygauge.operators.packets import deduplicate_by_time
from citygauge.operators.series import Series
from citygauge.schemas import ARRIVAL_ORDER
from citygauge.session import materialize
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output

GRID_MS = 10 * MINUTE_MS
MAX_HOLD_MS = HOUR_MS
MIN_STUCK_READINGS = 20
OUTLIER_WINDOW_SIZE = 30
OUTLIER_SCORE_THRESHOLD = 6
MIN_SHARED_SECONDS = 10
# Approximate number of a bridge's locations per salt group in the correlation self-join.
LOCATIONS_PER_GROUP = 256

_SECOND = f"time_ms div {SECOND_MS} AS second"


def ten_minute_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate readings per sensor and write ``ten_minute_summaries``, partitioned by day.

    Readings are assigned to windows by event time, however late they arrive. Readings with the same
    timestamp are deduplicated, keeping the last to arrive.
    """
    packet_log = Tables(spark, data_dir).packet_log()
    readings = deduplicate_by_time(
        packet_log.readings(), packet_log.by_sample_time("sensor_id"), "v"
    )
    summaries = readings.groupBy(
        "sensor_id", floor_to("time_ms", GRID_MS).alias("window_ms")
    ).agg(
        F.count("*").alias("n_readings"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.avg("v").alias("mean_v"),
        F.expr("sqrt(avg(double(v) * v)) AS rms_v"),
        F.min_by("v", "time_ms").alias("first_v"),
        F.max_by("v", "time_ms").alias("last_v"),
    )
    summaries = summaries.withColumn("day", to_utc_date("window_ms"))
    return (
        Output(spark, output_dir)
        .publish("ten_minute_summaries", summaries, ["day"])
        .drop("day")
    )


def regular_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample gas, heat and drain series to a ten-minute grid, forward-filling for up to an hour.

    Each reading fills the grid points from its timestamp until the sensor's next reading or the
    one-hour limit, so a single sort of the readings produces each point exactly once.
    """
    packet_log = Tables(spark, data_dir).packet_log(sectors.BANDED)
    return (
        deduplicate_by_time(
            packet_log.readings(), packet_log.by_sample_time("sensor_id"), "v"
        )
        .withColumn("first_ms", floor_to(f"time_ms + {GRID_MS - 1}", GRID_MS))
        .withColumn("last_ms", F.expr(f"least(next_ms, time_ms + {MAX_HOLD_MS}) - 1"))
        .where("first_ms <= last_ms")
        .withColumn(
            "grid_ms", F.expr(f"explode(sequence(first_ms, last_ms, {GRID_MS}))")
        )
        .selectExpr("sensor_id", "grid_ms", "v", "grid_ms - time_ms AS age_ms")
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long runs of a constant value, a fault that range and threshold checks cannot detect.

    Returns one row per run of at least twenty readings in event-time order. A run is ``ongoing`` if
    it includes the sensor's latest reading.
    """
    packet_log = Tables(spark, data_dir).packet_log()
    series = packet_log.by_sample_time("sensor_id")
    runs = (
        series.runs(deduplicate_by_time(packet_log.readings(), series, "v"), F.col("v"))
        .groupBy(*series.groups, "run_no")
        .agg(
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
            F.count("*").alias("n_readings"),
            F.min("v").alias("v"),
            F.expr("any(next_ms IS NULL) AS ongoing"),
        )
    )
    is_long = F.col("n_readings") >= MIN_STUCK_READINGS
    if series.is_cut:
        # Only a chunk's first and last runs can span chunks, so drop other short runs pre-shuffle.
        chunk_window = Window.partitionBy(series.groups)
        run_no = F.col("run_no")
        is_boundary_run = run_no.isin(
            F.min(run_no).over(chunk_window), F.max(run_no).over(chunk_window)
        )
        partial_runs = runs.withColumn("matters", is_long | is_boundary_run).where(
            "matters"
        )
        runs = partial_runs.groupBy("sensor_id", "run_no").agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("n_readings").alias("n_readings"),
            F.min("v").alias("v"),
            F.bool_or("ongoing").alias("ongoing"),
        )
    return runs.where(is_long).drop("run_no")


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers by rolling z-score, which requires no configured thresholds.

    ``score`` is the z-score against the sensor's previous thirty readings, and its absolute value
    must exceed six. Readings with a shorter or constant history are skipped.
    """
    packet_log = Tables(spark, data_dir).packet_log()
    readings = packet_log.readings().select(
        "sensor_id", *ARRIVAL_ORDER, "pos", "time_ms", "v"
    )
    rolling_aggs = {"n": F.count("v"), "mean_v": F.avg("v"), "sd_v": F.stddev_samp("v")}
    return (
        packet_log.by_arrival("sensor_id")
        .then_by("pos")
        .sliding(readings, OUTLIER_WINDOW_SIZE, **rolling_aggs)
        .withColumn("score", F.expr("try_divide(v - mean_v, sd_v)"))
        .where(f"n = {OUTLIER_WINDOW_SIZE} AND abs(score) > {OUTLIER_SCORE_THRESHOLD}")
        .select(
            "packet_id", "pos", "sensor_id", "time_ms", "v", "mean_v", "sd_v", "score"
        )
    )


def bridge_sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each bridge's locations to distinguish a structural response from a sensor fault.

    The self-join only pairs locations that report in the same second, and the pairs are partially
    aggregated within the join task. The join key is salted, so a bridge with many locations is
    split across several tasks per second.
    """
    readings = Tables(spark, data_dir).ruled_readings("bridge_id")
    per_second = readings.groupBy("bridge_id", "location_id", F.expr(_SECOND))
    per_second = materialize(per_second.agg(F.avg("v").alias("mean")))
    group_counts = per_second.groupBy("bridge_id").agg(
        F.expr(
            f"1 + approx_count_distinct(location_id) div {LOCATIONS_PER_GROUP} AS n_groups"
        )
    )
    per_second = lookup(
        per_second,
        group_counts,
        Series.of(per_second, ["bridge_id"], ["second", "location_id"]),
    )

    def build_join_side(alias: str, salt_expr: str) -> DataFrame:
        aliased_cols = [f"location_id AS location_{alias}", f"mean AS {alias}"]
        return per_second.selectExpr(
            "bridge_id", "second", f"{salt_expr} AS group", *aliased_cols
        )

    return (
        build_join_side("a", "pmod(xxhash64(location_id), n_groups)")
        .join(
            build_join_side("b", "explode(sequence(0, n_groups - 1))"),
            ["bridge_id", "second", "group"],
        )
        .where("location_a < location_b")
        .groupBy("location_a", "location_b", "bridge_id")
        .agg(
            F.count("*").alias("n_seconds"),
            _correlation("a", "b").alias("correlation"),
        )
        .where(f"n_seconds >= {MIN_SHARED_SECONDS}")
    )


def strain_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress strain on bridge temperature, for temperature compensation of the zero offset.

    Fits one least-squares line per strain location to the per-second means of both signals.
    Requires at least ten overlapping seconds and a non-constant temperature.
    """
    readings = Tables(spark, data_dir).ruled_readings("bridge_id")

    def average_by_second(sensor_type: str, keys: list[str], alias: str) -> DataFrame:
        filtered = readings.where(readings.sensor_type == sensor_type)
        return filtered.groupBy(*keys, F.expr(_SECOND)).agg(F.avg("v").alias(alias))

    return (
        average_by_second("strain", ["location_id", "bridge_id"], "y")
        .join(
            average_by_second("temperature", ["bridge_id"], "x"),
            ["bridge_id", "second"],
        )
        .groupBy("location_id", "bridge_id")
        .agg(
            F.count("*").alias("n_points"),
            F.when(_is_non_constant("x"), F.regr_slope("y", "x")).alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            (_correlation("x", "y") ** 2).alias("r_squared"),
        )
        .where(f"n_points >= {MIN_SHARED_SECONDS} AND slope IS NOT NULL")
    )


def _is_non_constant(col_name: str) -> Column:
    """Check whether a column has more than one distinct value.

    Variance is unreliable here: floating-point error from merging partial aggregates can make it
    nonzero even when all values are equal.
    """
    return F.min(col_name) < F.max(col_name)


def _correlation(col_a: str, col_b: str) -> Column:
    """Return the Pearson correlation coefficient, or null if either column is constant."""
    coefficient = F.try_divide(
        F.covar_pop(col_a, col_b), F.stddev_pop(col_a) * F.stddev_pop(col_b)
    )
    return F.when(_is_non_constant(col_a) & _is_non_constant(col_b), coefficient)

"""Alarm levels of historical samples as received, before cleaning and regardless of sensor status.

These reports support threshold tuning by showing how the thresholds classify the raw signal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.functions.clock import HOUR_MS
from citygauge.operators.configuration import THRESHOLD_ITEMS
from citygauge.operators.joins import lookup
from citygauge.operators.levels import (
    IS_BREACH,
    NO_MATCH,
    grade_packets,
    grade_samples,
    match_slots,
)
from citygauge.operators.packets import deduplicate_by_time, explode_samples
from citygauge.operators.routing import IS_SIGNAL, add_routing_flags
from citygauge.operators.throttle import ALARM_INTERVAL_MS, throttle
from citygauge.schemas import ARRIVAL_ORDER, SENSOR_KEY
from citygauge.sources.tables import Tables

SWEPT_INTERVALS_MS = (1_000, ALARM_INTERVAL_MS, 60_000)
# Maximum gap between two consecutive samples that still counts as a level transition.
MAX_STEP_MS = HOUR_MS

_HAS_LEVEL = "classified AND alarm_level IS NOT NULL"


def slot_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each sample to its time-of-day slot and report why any sample is not graded.

    ``outcome`` is 'no_slots', 'no_match', 'stopped' (an earlier sample in the packet had no
    match) or 'matched'. Only matched samples are graded.
    """
    packets = match_slots(
        Tables(spark, data_dir).configured_packets(sectors.SLOTTED, THRESHOLD_ITEMS)
    )
    return explode_samples(packets, "slot_no", "applied_slot").selectExpr(
        "packet_id",
        "pos",
        *SENSOR_KEY,
        "time_ms",
        f"nullif(slot_no, {NO_MATCH}) AS slot_no",
        f"""CASE WHEN slot_no IS NULL THEN 'no_slots'
                 WHEN slot_no = {NO_MATCH} THEN 'no_match'
                 WHEN applied_slot IS NULL THEN 'stopped'
                 ELSE 'matched' END AS outcome""",
    )


def band_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all gas, heat and drain samples against the value bands in effect at the time.

    A sample gets the first level whose band contains its value, or 0 if none does. Samples without
    thresholds are not ``classified`` and keep their original level.
    """
    graded = grade_packets(
        Tables(spark, data_dir).configured_packets(sectors.BANDED, THRESHOLD_ITEMS)
    )
    return graded.select(
        "packet_id", "pos", *SENSOR_KEY, "time_ms", "v", "classified", "alarm_level"
    )


def ring_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all water, legacy and measured bridge samples against their nested threshold ranges.

    Uses the ranges (rings) in effect at the time. ``x`` is the value after zero-offset correction;
    severity increases with its distance from the normal range. Samples without thresholds are not
    ``classified`` and keep their original level.
    """
    packets = Tables(spark, data_dir).configured_packets(
        sectors.RINGED, THRESHOLD_ITEMS
    )
    return grade_packets(packets.where(IS_SIGNAL)).selectExpr(
        "packet_id",
        "pos",
        *SENSOR_KEY,
        "time_ms",
        "v AS x",
        "classified",
        "alarm_level",
    )


def muted_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breaches whose alarms were suppressed because the sensor was in trial mode or disabled.

    Returns one row per sensor and status. Gas and water sensors still raise alarms in trial mode,
    so only their other statuses appear.
    """
    packets = add_routing_flags(Tables(spark, data_dir).configured_packets())
    return (
        grade_packets(packets.where(f"{IS_SIGNAL} AND NOT to_alarm"))
        .where(IS_BREACH)
        .groupBy(*SENSOR_KEY, "status")
        .agg(
            F.count("*").alias("n_muted"),
            F.expr("count_if(alarm_level = 1) AS n_grave"),
            F.min("time_ms").alias("first_ms"),
            F.max("time_ms").alias("last_ms"),
        )
    )


def breach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive breaches into episodes and report when each one cleared.

    An episode is keyed by its first sample and spans packets and time gaps until a level-0 sample
    arrives. Samples without a level are ignored.
    """
    tables = Tables(spark, data_dir)
    packet_log = tables.packet_log()
    series = packet_log.arrivals.then_by("pos")
    graded = grade_packets(
        tables.configuration().attach(packet_log).where(IS_SIGNAL)
    ).where(_HAS_LEVEL)
    samples = graded.selectExpr(
        *SENSOR_KEY,
        *ARRIVAL_ORDER,
        "pos",
        "time_ms",
        "alarm_level",
        "alarm_level > 0 AS breach",
    )
    # Keep each episode's breaches and the level-0 sample that clears it.
    samples = series.previous(samples, after_breach=F.col("breach")).where(
        "breach OR after_breach"
    )
    episode_start_expr = (
        "if(after_breach, NULL, struct(packet_id, pos, time_ms, alarm_level))"
    )
    return (
        series.latest(samples, first=F.expr(episode_start_expr))
        .groupBy("first.packet_id", "first.pos", *SENSOR_KEY)
        .agg(
            F.min("first.time_ms").alias("start_ms"),
            F.expr("max_by(time_ms, (breach, polled_ms, packet_id, pos)) AS end_ms"),
            F.count_if("breach").alias("n_samples"),
            F.min("first.alarm_level").alias("first_level"),
            F.expr("min(alarm_level) FILTER (WHERE breach) AS worst_level"),
            F.expr("min(time_ms) FILTER (WHERE NOT breach) AS cleared_ms"),
        )
    )


def level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's level transitions to detect alarm chattering and sudden escalation.

    A transition is a pair of samples that are consecutive in event time and at most an hour apart.
    Self-transitions are included, so ``total_ms`` gives the time the sensor spends at each level.
    """
    tables = Tables(spark, data_dir)
    packet_log = tables.packet_log()
    series = packet_log.by_sample_time(*SENSOR_KEY)
    graded = grade_packets(
        tables.configuration().attach(packet_log).where(IS_SIGNAL)
    ).where(_HAS_LEVEL)
    levels = deduplicate_by_time(graded, series, "alarm_level")
    return (
        series.following(levels, to_level=F.col("alarm_level"))
        .where(f"next_ms - time_ms <= {MAX_STEP_MS}")
        .groupBy(*SENSOR_KEY, F.col("alarm_level").alias("from_level"), "to_level")
        .agg(
            F.count("*").alias("n_steps"), F.expr("sum(next_ms - time_ms) AS total_ms")
        )
    )


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate historical levels against levels under current thresholds; -1 means no level.

    Both configurations are attached to each packet to avoid joining the two sets of results.
    """
    tables = Tables(spark, data_dir)
    packet_log = tables.packet_log()
    configuration = tables.configuration()
    grading_cols = ("settings", "slots", "applied_slot")
    level = F.expr(f"if({_HAS_LEVEL}, alarm_level, -1)")

    historical = match_slots(configuration.attach(packet_log).where(IS_SIGNAL))
    historical = historical.withColumnsRenamed(
        {name: f"old_{name}" for name in grading_cols}
    )
    current_config = configuration.current().select(*SENSOR_KEY, "settings", "slots")
    with_both_configs = match_slots(
        lookup(historical, current_config, packet_log.arrivals, "left")
    )
    samples = explode_samples(with_both_configs, "applied_slot", "old_applied_slot")

    regraded = grade_samples(samples.withColumn("old_vals", F.col("vals")))
    regraded = regraded.withColumn("new_level", level).drop("classified")
    restored = regraded.withColumns(
        {name: F.col(f"old_{name}") for name in (*grading_cols, "vals")}
    )
    return (
        grade_samples(restored)
        .groupBy(*SENSOR_KEY, level.alias("old_level"), "new_level")
        .agg(F.count("*").alias("n_samples"))
    )


def alarm_throttle_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many bridge alarms would be sent under different throttle intervals.

    Returns one row per interval and sensor, based on breaches in the uncleaned data.
    ``n_grave_dropped`` counts the level-1 breaches that the interval would suppress.
    """
    tables = Tables(spark, data_dir)
    packet_log = tables.packet_log(["bridge"])
    configured = tables.configuration(["bridge"], THRESHOLD_ITEMS).attach(packet_log)
    graded = grade_packets(configured.where(IS_SIGNAL))
    intervals = F.explode(F.lit(list(SWEPT_INTERVALS_MS)).cast("array<bigint>"))
    candidates = graded.where(IS_BREACH).select(
        *SENSOR_KEY,
        *ARRIVAL_ORDER,
        "pos",
        "rtime",
        "time_ms",
        "alarm_level",
        intervals.alias("interval_ms"),
    )
    return (
        throttle(candidates, packet_log.arrivals.then_by("pos").apart_by("interval_ms"))
        .groupBy("interval_ms", "sensor_id")
        .agg(
            F.count("*").alias("n_candidates"),
            F.count_if("sent").alias("n_sent"),
            F.expr("count_if(alarm_level = 1 AND NOT sent) AS n_grave_dropped"),
            F.expr(
                "max_by(time_ms, (sent, polled_ms, packet_id, pos)) AS last_sent_ms"
            ),
        )
    )

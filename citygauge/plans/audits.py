"""Audits for silent monitoring failures, which raise neither an error nor an alarm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.operators.latest_store import MemberBuilder
from citygauge.operators.levels import grade_packets
from citygauge.operators.monitoring import Monitor
from citygauge.operators.routing import IS_SIGNAL
from citygauge.schemas import SENSOR_KEY
from citygauge.settings import STORE_LENGTH
from citygauge.sources.tables import Tables


def masked_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sent bridge alarms after which throttling suppressed a more severe alarm.

    Throttling ignores levels, so operators who receive a low-severity alarm aren't notified if it
    escalates within the interval. Returns one row per such alarm, summarizing those it masked.
    """
    tables = Tables(spark, data_dir)
    log = tables.packet_log(["bridge"])
    breaches = Monitor(log, tables.configuration(["bridge"])).throttle_decisions()
    sent_alarm = F.expr("if(sent, struct(packet_id, pos, time_ms, alarm_level), NULL)")
    return (
        log.arrivals.then_by("pos")
        .latest(breaches, told=sent_alarm)
        .where("alarm_level < told.alarm_level")
        .groupBy("told", "sensor_id")
        .agg(
            F.count("*").alias("n_masked"),
            F.min("alarm_level").alias("masked_level"),
            F.min("time_ms").alias("first_masked_ms"),
        )
        .selectExpr("told.*", "* EXCEPT (told)")
    )


def config_version_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by alarm level for each version of a sensor's configuration.

    Comparing a sensor's versions shows which change made it noisy or left its samples
    unclassified. Samples are counted as received, regardless of sensor status.
    """
    packets = Tables(spark, data_dir).configured_packets().where(IS_SIGNAL)
    level_counts = [
        f"count_if(classified AND alarm_level = {k}) AS n_level{k}" for k in (1, 2, 3)
    ]
    return (
        grade_packets(packets)
        .groupBy(*SENSOR_KEY, "settings_change_id", "slots_change_id")
        .agg(
            F.min("polled_ms").alias("first_ms"),
            F.max("polled_ms").alias("last_ms"),
            F.count("*").alias("n_samples"),
            F.expr("count_if(NOT classified OR alarm_level IS NULL) AS n_unchecked"),
            *map(F.expr, level_counts),
        )
    )


def latest_store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sensor's set in the merged store, to find dashboards that show wrong data.

    Ages are relative to the latest polling time. A set may be stale because the timestamp check
    rejects all new samples, or hold future-dated members, which rank first and evict real samples.
    """
    tables = Tables(spark, data_dir)
    log = tables.packet_log()
    new_samples = Monitor(log, tables.configuration()).to_store()
    now_ms = tables.read("packets").agg(F.max("polled_ms")).scalar()
    return (
        MemberBuilder(tables.stored_members())
        .merged(new_samples, log.arrivals.n_tasks)
        .withColumn("age_ms", now_ms - F.col("score_ms"))
        .groupBy(*SENSOR_KEY)
        .agg(
            F.count("*").alias("n_members"),
            F.expr(f"count(*) = {STORE_LENGTH.of(spark)} AS is_full"),
            F.expr("count_if(age_ms < 0) AS n_future"),
            F.min("age_ms").alias("newest_age_ms"),
            F.max("age_ms").alias("oldest_age_ms"),
        )
    )

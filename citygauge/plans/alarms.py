"""Batch replay of the alarms sent by the monitors, and reports built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.functions.clock import HOUR_MS, MINUTE_MS, floor_to, to_utc_date
from citygauge.operators.components import connected_components
from citygauge.operators.joins import lookup, build_bloom_filter
from citygauge.operators.monitoring import Monitor
from citygauge.operators.series import Series
from citygauge.schemas import SENSOR_KEY
from citygauge.session import materialize
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output

ALARM_KEY = ("packet_id", "pos", "cause")

CONTEXT_MS = MINUTE_MS
# Maximum gap between alarms of the same sensor or site for them to belong to one incident.
SENSOR_LINK_MS = HOUR_MS
SITE_LINK_MS = MINUTE_MS

_LOCATION_COLUMNS = ("location_id", "terminal_id")
_ALARM_KINDS = {
    "n_level1": "cause = 'threshold' AND alarm_level = 1",
    "n_level2": "cause = 'threshold' AND alarm_level = 2",
    "n_level3": "cause = 'threshold' AND alarm_level = 3",
    "n_range": "cause = 'range'",
    "n_burst": "cause = 'burst'",
}


def get_sent_alarms(
    tables: Tables, places: Sequence[str] = _LOCATION_COLUMNS
) -> DataFrame:
    """Return all sectors' alarms after status filtering, cleaning, zeroing and throttling.

    `places` selects which of the ``location_id`` and ``terminal_id`` columns to include.
    """
    excluded_cols = [name for name in _LOCATION_COLUMNS if name not in places]
    log = tables.packet_log().without(
        "sensor_no", "sensor_type", "monitoring", *excluded_cols
    )
    alarms = Monitor(log, tables.configuration()).alarms()
    return alarms.selectExpr(
        *ALARM_KEY,
        *SENSOR_KEY,
        *places,
        "rtime",
        "time_ms",
        "alarm_level",
        "vals[0] AS v",
    )


def alarm_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the city's threshold, range and burst alarms to ``alarms``, partitioned by sector.

    These are exactly the alarms that the monitors would have sent, each with its ``cause`` and its
    cleaned and zeroed first value ``v``.
    """
    alarms = get_sent_alarms(Tables(spark, data_dir))
    return Output(spark, output_dir).publish("alarms", alarms, ["sector"])


def alarm_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alarms per sector and day by cause and level, with totals and the noisiest sensor.

    A null ``alarm_day`` marks a sector subtotal, and a null ``sector`` the grand total. Only
    threshold alarms are counted by level. Ties for the noisiest sensor go to the lowest id.
    """
    alarms = get_sent_alarms(Tables(spark, data_dir), places=())
    alarms = alarms.withColumn("alarm_day", to_utc_date("time_ms"))
    group_cols = ["sensor_id", "sector", "alarm_day"]
    per_sensor = alarms.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.count("*").alias("n"),
        *[
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in _ALARM_KINDS.items()
        ],
    )
    return per_sensor.groupBy("sector", "alarm_day").agg(
        F.sum("n").alias("n_alarms"),
        *[F.sum(name).alias(name) for name in _ALARM_KINDS],
        F.count("*").alias("n_sensors"),
        F.expr("min_by(sensor_id, (-n, sensor_id)) AS top_sensor_id"),
        F.max("n").alias("top_alarms"),
    )


def alarm_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each alarm's raw signal over the minute before and the minute after it.

    A range join of alarms to readings would approach a cross join on a busy sensor. Instead, each
    one-minute window is split into the tail of one clock minute and the head of the next, so
    running sums within each minute cover all alarms at once.
    """
    tables = Tables(spark, data_dir)
    readings = tables.packet_log().readings()
    bounds_expr = f"""inline(array(
        ('before' AS side, true AS is_tail, time_ms - {CONTEXT_MS} AS at_ms),
        ('before' AS side, false AS is_tail, time_ms AS at_ms),
        ('after' AS side, true AS is_tail, time_ms + 1 AS at_ms),
        ('after' AS side, false AS is_tail, time_ms + 1 + {CONTEXT_MS} AS at_ms)))"""
    bounds = materialize(
        get_sent_alarms(tables).selectExpr(
            *ALARM_KEY, "sensor_id", "time_ms", bounds_expr
        )
    )

    sums = _compute_head_tail_sums(
        bounds.select("sensor_id", "at_ms").distinct(), readings
    )
    partial_sums = lookup(
        bounds, sums, Series.of(bounds, ["sensor_id", "at_ms"], ALARM_KEY)
    )
    partial_sums = partial_sums.withColumn("part", F.expr("if(is_tail, tail, head)"))

    def build_aggs(side: str) -> list[Column]:
        n, total = (
            f"sum(part.{c}) FILTER (WHERE side = '{side}')" for c in ("n", "total")
        )
        return [
            F.expr(f"zeroifnull({n}) AS n_{side}"),
            F.expr(f"{total} / {n} AS mean_{side}"),
        ]

    by_alarm = partial_sums.groupBy(*ALARM_KEY, "sensor_id", "time_ms")
    return by_alarm.agg(*build_aggs("before"), *build_aggs("after"))


def _compute_head_tail_sums(points: DataFrame, readings: DataFrame) -> DataFrame:
    """Count and sum the readings in each point's minute: ``head`` before, ``tail`` at or after."""
    minutes = points.withColumn("minute_ms", floor_to("at_ms", CONTEXT_MS))
    bloom_filter = build_bloom_filter(minutes, ["sensor_id", "minute_ms"])
    readings = bloom_filter(
        readings.withColumn("minute_ms", floor_to("time_ms", CONTEXT_MS))
    )
    per_timestamp = readings.groupBy("sensor_id", F.col("time_ms").alias("at_ms"))
    per_timestamp = per_timestamp.agg(
        F.count("*").alias("n"), F.sum("v").alias("total")
    )
    # A window partition has at most two rows per millisecond. Points have null `n` and sort first.
    minute_window = Window.partitionBy("sensor_id", floor_to("at_ms", CONTEXT_MS))

    def running_sums(*order_cols: Column | str) -> Column:
        window = minute_window.orderBy(*order_cols)
        return F.struct(
            [F.sum(name).over(window).alias(name) for name in ("n", "total")]
        )

    return (
        per_timestamp.unionByName(points, allowMissingColumns=True)
        .withColumns(
            {
                "head": running_sums("at_ms", "n"),
                "tail": running_sums(F.desc("at_ms"), F.desc("n")),
            }
        )
        .where("n IS NULL")
        .drop("n", "total")
    )


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group alarms that are transitively linked by sensor or site into incidents.

    To avoid a pairwise self-join, each sensor's alarms are sessionized, and an alarm links its
    session to that of the site's previous alarm. Incidents are the graph's connected components.
    """
    alarms = get_sent_alarms(
        Tables(spark, data_dir), places=["location_id"]
    ).selectExpr(
        *ALARM_KEY,
        *SENSOR_KEY,
        "time_ms",
        "substring_index(location_id, '#', 1) AS site",
    )
    return group_incidents(materialize(alarms))


def group_incidents(alarms: DataFrame) -> DataFrame:
    """Return one row per incident from alarms with a sensor, ``time_ms`` and nullable ``site``."""
    order_cols = ["time_ms", *ALARM_KEY]
    by_sensor = Series.of(alarms, SENSOR_KEY, order_cols)
    alarms = by_sensor.sessions(alarms, "time_ms", SENSOR_LINK_MS, "sensor_since")
    alarms = materialize(
        alarms.withColumn("node", F.to_json(F.struct(*SENSOR_KEY, "sensor_since")))
    )

    alarms_with_site = alarms.where("site IS NOT NULL")
    edges = (
        Series.of(alarms_with_site, ["site"], order_cols)
        .previous(alarms_with_site, neighbour=F.struct("node", "time_ms"))
        .where(
            f"node != neighbour.node AND time_ms - neighbour.time_ms <= {SITE_LINK_MS}"
        )
        .selectExpr(
            "least(node, neighbour.node) AS a", "greatest(node, neighbour.node) AS b"
        )
        .distinct()
    )

    sessions = alarms.groupBy("node", "sensor_id").agg(
        F.min(F.struct(*ALARM_KEY)).alias("least"),
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
        F.count("*").alias("n_alarms"),
    )
    return (
        sessions.join(connected_components(materialize(edges)), "node", "left")
        .groupBy(F.coalesce("component", "node"))
        .agg(
            F.min("least").alias("least"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("n_alarms").alias("n_alarms"),
            F.count_distinct("sensor_id").alias("n_sensors"),
        )
        .select("least.*", "first_ms", "last_ms", "n_alarms", "n_sensors")
    )

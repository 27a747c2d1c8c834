"""Streaming jobs for the control room dashboards: throughput, last readings, uptime, alarm floods."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge import sectors
from citygauge.functions.clock import MINUTE_MS, floor_to
from citygauge.operators.packets import IS_VALID, PacketLog
from citygauge.operators.series import Series
from citygauge.schemas import ARRIVAL_ORDER, SENSOR_KEY, SENSOR_FIELDS
from citygauge.session import run_concurrently, materialize
from citygauge.settings import CLOCK_TOLERANCE_MS
from citygauge.sources.feeds import Feed, Transform
from citygauge.sources.tables import Tables
from citygauge.streaming.monitors import MonitorMemory
from citygauge.streaming.runner import Pace, StreamRun, save_state
from citygauge.streaming.state import CityOrder

SESSION_GAP_MS = 10 * MINUTE_MS

FLOOD_WINDOW = "10 minutes"
FLOOD_SLIDE = "2 minutes"
FLOOD_ALARM_THRESHOLD = 10

_THROUGHPUT_FIELDS = """topic string, minute_ms bigint, n_packets bigint, n_unsound bigint,
    n_samples bigint, max_queue_ms bigint"""
_READING_FIELDS = f"""{SENSOR_FIELDS}, n_readings bigint, newest struct<time_ms bigint,
    polled_ms bigint, packet_id bigint, pos int, location_id string, vals array<float>>"""
_ALARM_FIELDS = "terminal_id string, sensor_id string, rtime bigint, alarm_level int"
_COUNT_FIELDS = (
    "terminal_id string, window_ms bigint, sensor_id string, n bigint, grave bigint"
)
_SESSION_FIELDS = "terminal_id string, first_ms bigint, last_ms bigint, n_packets bigint, n_samples bigint"


class RunningTotalsTable:
    """An output table of running `aggregations`, keyed by its remaining columns.

    Each batch appends its partial aggregates to the table's change log. Late rows are therefore
    never dropped and, unlike a state store without a watermark, old keys add no per-batch cost.
    """

    def __init__(
        self,
        run: StreamRun,
        name: str,
        schema_ddl: str,
        aggregations: Mapping[str, Callable[[str], Column]],
    ):
        self._run, self._totals = run, aggregations
        self._table = run.upserted(
            name, schema_ddl, lambda old, new: self._add_up(old.union(new))
        )

    def follow(self, feed: Feed, unfold: Transform = lambda df: df) -> DataFrame:
        """Aggregate a feed of rows that have the table's columns, and return the table.

        Each batch is materialized first, so pass any transform that explodes rows as `unfold`.
        """

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._table.upsert(self._add_up(unfold(batch_df)), batch_id)

        self._run.run(feed, upsert_batch)
        return self._table.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*df.drop(*self._totals).columns)
        return grouped.agg(
            *[agg_fn(name).alias(name) for name, agg_fn in self._totals.items()]
        )


def stream_bridge_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Count packets and samples per bridge topic and minute, and write them to ``throughput``.

    No watermark is used, because late packets must not be dropped.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, restart_dir, trigger_config)

    def compute_metrics(packets_df: DataFrame) -> DataFrame:
        routed_df = PacketLog(packets_df, tables.routes, ["bridge"]).routed
        return routed_df.withColumn("is_sound", F.expr(f"({IS_VALID}) IS TRUE")).select(
            "topic",
            floor_to("polled_ms", MINUTE_MS).alias("minute_ms"),
            F.lit(1).alias("n_packets"),
            F.expr("int(NOT is_sound) AS n_unsound"),
            F.expr("if(is_sound, size(entries), 0) AS n_samples"),
            F.expr("if(is_sound, polled_ms - rtime, NULL) AS max_queue_ms"),
        )

    aggregations = {
        "n_packets": F.sum,
        "n_unsound": F.sum,
        "n_samples": F.sum,
        "max_queue_ms": F.max,
    }
    table = RunningTotalsTable(run, "throughput", _THROUGHPUT_FIELDS, aggregations)
    return table.follow(
        tables.topic_feed(["bridge"], trigger_config.files_per_batch).then(
            compute_metrics
        )
    )


def stream_last_reading(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Maintain the latest reading for each sensor in ``last_readings``.

    A late packet never overwrites a newer reading. Readings timestamped too far in the future
    (clock skew) are ignored.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, restart_dir, trigger_config)

    def extract_readings(packets_df: DataFrame) -> DataFrame:
        reading_struct = F.struct(
            "time_ms", *ARRIVAL_ORDER, "pos", "location_id", "vals"
        )
        return (
            PacketLog(packets_df, tables.routes, sectors.ALL)
            .readings()
            .where(f"time_ms - polled_ms <= {CLOCK_TOLERANCE_MS.of(spark)}")
            .select(
                *SENSOR_KEY,
                F.lit(1).alias("n_readings"),
                reading_struct.alias("newest"),
            )
        )

    table = RunningTotalsTable(
        run, "last_readings", _READING_FIELDS, {"n_readings": F.sum, "newest": F.max}
    )
    latest_df = table.follow(
        tables.feed("packets", trigger_config.files_per_batch).then(extract_readings)
    )
    output_columns = [
        f"newest.{name}"
        for name in ("packet_id", "pos", "location_id", "time_ms", "vals")
    ]
    return latest_df.select(*SENSOR_KEY, *output_columns, "n_readings")


def stream_alarm_floods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Find terminals that raise more than ten alarms in a sliding ten-minute window.

    One stream derives the ``alarms`` table from packets. A second, `detect_floods`, processes that
    table's new rows every ten seconds and once more at the end.
    """
    tables, run = Tables(spark, data_dir), StreamRun(
        spark, output_dir, restart_dir, trigger_config
    )
    monitor_state = MonitorMemory(sectors.ALL, tables, run)
    alarms_table, floods_df = run.output("alarms", _ALARM_FIELDS, followable=True), None

    def write_alarms(packets_df: DataFrame, batch_id: int) -> None:
        log = PacketLog(packets_df, tables.routes, sectors.ALL)
        monitor_state.advance(
            log,
            batch_id,
            lambda monitor: alarms_table.write(monitor.alarms(), batch_id),
        )

    def count_alarms() -> None:
        nonlocal floods_df
        flood_run = StreamRun(
            spark, run.output_dir, f"{run.restart_dir}/floods", Pace()
        )
        floods_df = detect_floods(
            alarms_table.feed(trigger_config.files_per_batch), flood_run
        )

    packets = tables.feed("packets", trigger_config.files_per_batch)
    monitor_state.configuration.consume(packets, write_alarms, report=count_alarms)
    return floods_df


def detect_floods(alarms: Feed, run: StreamRun) -> DataFrame:
    """Return the windows with an alarm flood. Alarms may arrive out of order and arbitrarily late.

    Counts are stored per sensor in ``alarm_counts``, so counting distinct sensors needs no sets.
    They are updated incrementally, so a flood is reported before its window closes.
    """

    def assign_windows(alarms_df: DataFrame) -> DataFrame:
        window = F.window(F.timestamp_millis("rtime"), FLOOD_WINDOW, FLOOD_SLIDE)
        return (
            alarms_df.where("terminal_id IS NOT NULL")
            .withColumn("window", window)
            .selectExpr(
                "terminal_id",
                "unix_millis(window.start) AS window_ms",
                "sensor_id",
                "1 AS n",
                "int(alarm_level <=> 1) AS grave",
            )
        )

    return (
        RunningTotalsTable(
            run, "alarm_counts", _COUNT_FIELDS, {"n": F.sum, "grave": F.sum}
        )
        .follow(alarms, unfold=assign_windows)
        .groupBy("terminal_id", "window_ms")
        .agg(
            F.sum("n").alias("n_alarms"),
            F.sum("grave").alias("n_grave"),
            F.count("sensor_id").alias("n_sensors"),
        )
        .where(f"n_alarms > {FLOOD_ALARM_THRESHOLD}")
    )


def stream_reporting_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_dir: str | None = None,
    trigger_config: Pace = Pace(),
) -> DataFrame:
    """Sessionize packets by terminal to track uptime, with a ten-minute inactivity gap.

    Closed sessions are written to ``sessions``; the result also includes open ones. Open sessions
    are stored as one row per sensor, whereas ``session_window`` would need a set of all sensors in
    a single row.
    """
    tables = Tables(spark, data_dir)
    run = StreamRun(spark, output_dir, restart_dir, trigger_config)
    closed_sessions = run.output("sessions", f"{_SESSION_FIELDS}, n_sensors bigint")
    open_sessions = run.state(
        "open_sessions", f"{_SESSION_FIELDS}, sensor_id string, since bigint"
    )
    order_validator = CityOrder(run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        packets_df = PacketLog(batch_df, tables.routes, sectors.ALL).sound
        order_validator.check(packets_df, batch_id)
        sensor_sessions_df = materialize(
            _aggregate_sensor_sessions(
                packets_df, open_sessions.newest(before=batch_id)
            )
        )
        now_ms = sensor_sessions_df.agg(F.max("last_ms")).scalar()
        closed_df = _merge_sensor_sessions(sensor_sessions_df).where(
            now_ms - F.col("last_ms") > SESSION_GAP_MS
        )
        open_df = sensor_sessions_df.join(closed_df, ["terminal_id", "since"], "anti")
        run_concurrently(
            spark,
            lambda: closed_sessions.write(closed_df, batch_id),
            lambda: save_state(open_sessions, open_df, batch_id),
        )

    run.run(tables.feed("packets", trigger_config.files_per_batch), process_batch)
    return closed_sessions.since().unionByName(
        _merge_sensor_sessions(open_sessions.newest()).drop("since")
    )


def _aggregate_sensor_sessions(packets_df: DataFrame, open_df: DataFrame) -> DataFrame:
    """Aggregate by sensor and session. A session is keyed by its terminal and start, ``since``."""
    # Pre-aggregating by bin is safe: no gap within a bin is long enough to end a session.
    bin_ms = floor_to("polled_ms", SESSION_GAP_MS)
    intervals_df = materialize(
        packets_df.where("terminal_id IS NOT NULL")
        .groupBy("terminal_id", "sensor_id", bin_ms.alias("bin_ms"))
        .agg(
            F.min("polled_ms").alias("first_ms"),
            F.max("polled_ms").alias("last_ms"),
            F.count("*").alias("n_packets"),
            F.sum(F.size("entries")).alias("n_samples"),
        )
        .drop("bin_ms")
        .unionByName(open_df.drop("since"))
    )
    series = Series.of(
        intervals_df, ["terminal_id"], ["first_ms", "sensor_id", "last_ms"]
    )
    intervals_df = series.sessions(intervals_df, "last_ms", SESSION_GAP_MS, "since")
    return intervals_df.groupBy("terminal_id", "since", "sensor_id").agg(
        *_session_aggregates()
    )


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.sum("n_packets").alias("n_packets"),
        F.sum("n_samples").alias("n_samples"),
    ]


def _merge_sensor_sessions(sensor_sessions_df: DataFrame) -> DataFrame:
    grouped = sensor_sessions_df.groupBy("terminal_id", "since")
    return grouped.agg(*_session_aggregates(), F.count("*").alias("n_sensors"))

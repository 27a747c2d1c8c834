"""Reports on sensor configuration: current state, change history and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.functions.clock import DAY_MS
from citygauge.operators.configuration import (
    BOUND_KEYS,
    CHANGE_ORDER,
    NUMBER_KEYS,
    ConfigurationHistory,
    parse_changes,
    find_malformed_changes,
)
from citygauge.operators.levels import IS_MISSING_BOUND, IS_MISSING_LOWER_BOUND
from citygauge.operators.series import Series
from citygauge.schemas import SENSOR_KEY
from citygauge.session import run_concurrently, materialize
from citygauge.sources.tables import Tables
from citygauge.sources.versioned import Output

_BOUNDS_IN_ORDER = f"""
    CASE WHEN sector IN ('bridge', 'water', 'legacy')
             THEN down1 < down2 AND down2 < down3 AND down3 < up3 AND up3 < up2 AND up2 < up1
         WHEN {IS_MISSING_LOWER_BOUND} THEN up1 < up2 AND up2 < up3
         ELSE down1 < up1 AND down2 < up2 AND down3 < up3
    END"""
_HAS_BOUNDS = "(slot_no >= 0 OR sector IN ('gas', 'bridge'))"

_ROW_PROBLEMS = {
    "missing_bound": f"{_HAS_BOUNDS} AND {IS_MISSING_BOUND}",
    "crossed_bounds": f"{_HAS_BOUNDS} AND NOT {IS_MISSING_BOUND} AND NOT {_BOUNDS_IN_ORDER}",
    "dead_slot": "slot_no >= 0 AND (start_ms < end_ms OR is_dynamic) IS NOT TRUE",
}
_SENSOR_PROBLEMS = {
    "no_burr": "sector IN ('bridge', 'water', 'legacy') AND (burr_min IS NULL OR burr_max IS NULL)",
    "no_zero": "sector IN ('bridge', 'legacy') AND zero_value IS NULL",
    "no_slots": "sector IN ('water', 'legacy') AND slot_no < 0",
}

# A slot excludes both endpoints, so it covers the half-open millisecond range [`low`, `high`).
_SLOT_SPANS = f"""filter(
    transform(slots, (slot, slot_no) -> struct(
        slot_no,
        slot.start_ms < slot.end_ms AS is_whole,
        least(greatest(slot.start_ms, -1), {DAY_MS}) + 1 AS low,
        least(slot.end_ms, {DAY_MS}) AS high)),
    span -> span.is_whole AND span.low < span.high)"""
_SPAN_EDGES = (
    f"array_sort(array_distinct(concat(array(0L, {DAY_MS}L), spans.low, spans.high)))"
)
_DAY_SEGMENTS = """transform(slice(edges, 1, size(edges) - 1), (edge, i) -> struct(
    edges[i + 1] - edge AS length,
    filter(spans, span -> span.low <= edge AND edge < span.high).slot_no AS covering))"""


def config_current(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each sensor's current thresholds to ``sensor_config``, one typed row per time slot.

    A sensor with settings but no slots has one row with ``slot_no`` -1. Changes with a malformed
    body go to ``quarantined_changes``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    malformed_changes = find_malformed_changes(tables.read("config_changes"))
    current, _ = run_concurrently(
        spark,
        lambda: output.publish(
            "sensor_config", _get_threshold_rows(tables.configuration())
        ),
        lambda: output.publish("quarantined_changes", malformed_changes),
    )
    return current


def config_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps and contradictions in the current configuration that would break or mute alarms.

    Returns one row per problem. Missing bounds, out-of-order bounds and slots that can never match
    are reported under their ``slot_no``. Missing burr (spike) bounds, zero value or slots are
    reported once per sensor under -1.
    """
    checks = [
        f"if({condition}, (slot_no, '{problem}' AS problem), NULL)"
        for problem, condition in _ROW_PROBLEMS.items()
    ] + [
        f"if(slot_no <= 0 AND {condition}, (-1 AS slot_no, '{problem}' AS problem), NULL)"
        for problem, condition in _SENSOR_PROBLEMS.items()
    ]
    thresholds = _get_threshold_rows(Tables(spark, data_dir).configuration())
    return thresholds.selectExpr(
        *SENSOR_KEY, f"inline(array_compact(array({', '.join(checks)})))"
    )


def config_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each sensor's settings and slots, with exclusive end times.

    A version is valid until the same item is set again or its node is removed; the current one has
    a null end. Zero-duration versions are kept, and version numbers continue after a removal.
    """
    changes = Tables(spark, data_dir).configuration().item_changes()
    changes = materialize(changes.where("item != 'status'").drop("status").distinct())
    series = Series.of(changes, [*SENSOR_KEY, "item"], CHANGE_ORDER)
    changes = series.running_sum(changes, version_no=F.col("is_live").cast("int"))
    changes = series.following(changes, successor=F.struct("changed_ms", "is_live"))
    return changes.where("is_live").selectExpr(
        "change_id",
        "item AS piece",
        *SENSOR_KEY,
        "version_no",
        "changed_ms AS valid_from_ms",
        "successor.changed_ms AS valid_to_ms",
        """CASE successor.is_live WHEN true THEN 'replaced'
                                  WHEN false THEN 'removed' END AS ended_by""",
    )


def sensor_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which each sensor was live, in trial mode or disabled.

    Setting the same status again doesn't start a period, and removing a node doesn't end one. The
    current period has a null ``valid_to_ms``.
    """
    changes = Tables(spark, data_dir).configuration().item_changes()
    changes = materialize(changes.where("item = 'status'"))
    series = Series.of(changes, SENSOR_KEY, CHANGE_ORDER)
    transitions = series.previous(changes, earlier=F.col("status")).where(
        "NOT status <=> earlier"
    )
    return series.following(transitions, valid_to_ms=F.col("changed_ms")).selectExpr(
        *SENSOR_KEY, "change_id", "status", "changed_ms AS valid_from_ms", "valid_to_ms"
    )


def config_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change by its effect, so that operators see which ones were silently ignored.

    ``effect`` is 'removed', 'unreadable', 'applied' or 'ignored'. Changes are evaluated
    independently, so one that repeats the current values still counts as applied.
    """
    effects = parse_changes(Tables(spark, data_dir).read("config_changes")).selectExpr(
        "change_id",
        "sector",
        "node_name",
        """CASE WHEN removes THEN 'removed'
                WHEN unreadable THEN 'unreadable'
                WHEN settings IS NOT NULL OR slots IS NOT NULL OR size(statuses) > 0 THEN 'applied'
                ELSE 'ignored' END AS effect""",
        "settings IS NOT NULL AS sets_settings",
        "slots IS NOT NULL AND sector != 'legacy' AS sets_slots",
        "bigint(size(statuses)) AS n_statuses",
    )
    return effects.distinct()


def packet_config_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the settings, slots and status changes in effect for each valid packet.

    The as-of join is inclusive: a change applies from its own timestamp. An id is null if that item
    was never set or had been removed.
    """
    packets = Tables(spark, data_dir).configured_packets()
    return packets.select(
        "packet_id",
        *SENSOR_KEY,
        "settings_change_id",
        "slots_change_id",
        "status_change_id",
        "status",
    )


def config_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report without a configuration, and configurations that are unused.

    ``coverage`` reflects the state after all changes, while ``n_unconfigured`` counts the packets
    that had neither settings nor slots at the time. A status alone doesn't count as configuration.
    """
    tables = Tables(spark, data_dir)
    configuration = tables.configuration()
    is_unconfigured = "settings IS NULL AND slots IS NULL"
    traffic = configuration.attach(tables.packet_log()).groupBy(*SENSOR_KEY)
    traffic = traffic.agg(
        F.count("*").alias("sent"), F.expr(f"count_if({is_unconfigured}) AS bare")
    )
    nodes = configuration.current().selectExpr(
        *SENSOR_KEY, f"NOT ({is_unconfigured}) AS has_node"
    )
    return traffic.join(nodes.where("has_node"), list(SENSOR_KEY), "full").selectExpr(
        *SENSOR_KEY,
        "zeroifnull(sent) AS n_packets",
        "zeroifnull(bare) AS n_unconfigured",
        """CASE WHEN sent IS NULL THEN 'unused'
                WHEN has_node THEN 'configured'
                ELSE 'unconfigured' END AS coverage""",
    )


def slot_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily coverage, overlaps and gaps of each water, heat and drain sensor's time slots.

    Slot boundaries split the day into segments, each covered by a fixed set of slots. A sensor's
    slots come from one document, so this only needs array functions on a single row.
    """
    current = (
        Tables(spark, data_dir).configuration(["water", "heat", "drain"]).current()
    )

    def total_length(min_slots: int) -> str:
        segments = f"filter(stretches, s -> size(s.covering) >= {min_slots})"
        return f"aggregate({segments}, 0L, (ms, s) -> ms + s.length)"

    gaps = "filter(stretches, s -> size(s.covering) = 0)"
    reachable = (
        "array_distinct(array_compact(transform(stretches, s -> get(s.covering, 0))))"
    )
    return (
        current.where("slots IS NOT NULL")
        .withColumn("spans", F.expr(_SLOT_SPANS))
        .withColumn("edges", F.expr(_SPAN_EDGES))
        .withColumn("stretches", F.expr(_DAY_SEGMENTS))
        .selectExpr(
            *SENSOR_KEY,
            "bigint(size(slots)) AS n_slots",
            f"{total_length(min_slots=1)} AS covered_ms",
            f"{total_length(min_slots=2)} AS overlap_ms",
            f"zeroifnull(array_max({gaps}.length)) AS longest_gap_ms",
            f"bigint(size(slots) - size({reachable})) AS n_unreachable",
        )
    )


def _get_threshold_rows(configuration: ConfigurationHistory) -> DataFrame:
    return (
        configuration.current()
        .where("settings IS NOT NULL OR slots IS NOT NULL")
        .selectExpr(
            *SENSOR_KEY, "settings", "posexplode_outer(slots) AS (slot_no, slot)"
        )
        .selectExpr(
            *SENSOR_KEY,
            "coalesce(slot_no, -1) AS slot_no",
            "slot.start_ms",
            "slot.end_ms",
            *[
                f"coalesce(slot.bounds, settings.bounds).{name} AS {name}"
                for name in BOUND_KEYS
            ],
            *[f"settings.{name}" for name in (*NUMBER_KEYS, "is_dynamic")],
        )
    )

"""Despike water signals by comparing each sample with its two neighbours.

A sensor's state is its last three in-range samples. Each new one triggers classification of the
middle of those three, so the output lags by two samples. Packets are not exploded for this: one
window over packets fetches the preceding samples, and array functions do the rest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.operators.packets import explode_samples
from citygauge.operators.series import Series
from citygauge.schemas import SAMPLE_FIELDS, SENSOR_FIELDS

OUT_OF_RANGE_LEVEL = 9
# A burst alarm is raised for every this many consecutive RAMP samples within one packet.
BURST_LENGTH = 5

# Sample classifications, reported as rule_no.
UNCHECKED, SMOOTH, SPIKE, STEP, RAMP, ZIGZAG = range(6)

STATE_FIELDS = (
    f"{SENSOR_FIELDS}, memory array<struct<packet_id bigint, pos int, {SAMPLE_FIELDS}>>"
)

_HAS_BURR_BOUNDS = "(settings.burr_min IS NOT NULL AND settings.burr_max IS NOT NULL)"
_INDEXED_ENTRIES = (
    "transform(entries, (e, pos) -> (packet_id, pos, e.time_ms, e.alarm_level, e.vals))"
)


def _out_of_range_expr(sample: str) -> str:
    return f"""(settings.range_min IS NOT NULL AND settings.range_max IS NOT NULL
        AND {sample}.vals[0] NOT BETWEEN settings.range_min AND settings.range_max)"""


def _last_three_expr(samples: str) -> str:
    return f"slice({samples}, greatest(size({samples}) - 2, 1), 3)"


def _despike_rows_expr(signal: str) -> str:
    """Build SQL for one row per `signal` sample from the fourth on, using the three before it."""
    before, middle, after = (f"{signal}[i + {offset}].vals[0]" for offset in range(3))
    threshold = "abs(settings.burr_max)"

    def build_row(rule_no: int, source: str, vals: str) -> str:
        return f"""struct(x.pos, {source}.time_ms AS time_ms, {source}.alarm_level AS alarm_level,
            {vals} AS vals, {rule_no} AS rule_no)"""

    def keep_sample(rule_no: int) -> str:
        return build_row(rule_no, f"{signal}[i + 1]", f"{signal}[i + 1].vals")

    def replace_sample(rule_no: int, value: str) -> str:
        return build_row(rule_no, "x", f"array(float({value}))")

    return f"""transform(slice({signal}, 4, size({signal})), (x, i) -> CASE
        WHEN abs({middle} - {before}) <= {threshold} THEN {keep_sample(SMOOTH)}
        WHEN abs({after} - {before}) <= {threshold} THEN {replace_sample(SPIKE, f"({before} + {after}) / 2")}
        WHEN abs({after} - {middle}) <= {threshold} THEN {keep_sample(STEP)}
        WHEN ({middle} - {before}) * ({after} - {middle}) >= 0 THEN {keep_sample(RAMP)}
        ELSE {replace_sample(ZIGZAG, before)} END)"""


def despike_water(
    packets_df: DataFrame, arrival_series: Series, state_df: DataFrame | None = None
) -> DataFrame:
    """Replace each packet's ``entries`` with despiked rows. Packets must have ``settings``.

    Each row has the ``pos`` of the sample that triggered it, and its ``rule_no``. The original
    samples move to ``received``. ``memory`` is the sensor's state after the packet, or null if
    unchanged; the last non-null value per sensor is the `state_df` for the next batch.
    """
    in_range_samples = f"if({_HAS_BURR_BOUNDS}, filter(received, x -> NOT {_out_of_range_expr('x')}), array())"
    df = (
        packets_df.withColumn("received", F.expr(_INDEXED_ENTRIES))
        .withColumn("memory", F.expr(in_range_samples))
        .withColumn("memory", F.expr(_last_three_expr("memory")))
    )
    if state_df is not None:
        df = arrival_series.extend(df, state_df)
    # Looking back three packets with non-empty memory is enough to get the last three samples.
    df = df.withColumn("remembers", F.expr("size(memory) > 0"))
    df = arrival_series.apart_by("remembers").sliding(
        df, 3, earlier=F.collect_list("memory")
    )
    return (
        df.where("packet_id IS NOT NULL")
        .withColumn(
            "signal",
            F.expr(
                f"concat({_last_three_expr('flatten(earlier)')}, {in_range_samples})"
            ),
        )
        .selectExpr(
            *[name for name in packets_df.columns if name != "entries"],
            f"""if({_HAS_BURR_BOUNDS}, {_despike_rows_expr("signal")}, transform(received, x ->
                struct(x.pos, x.time_ms, x.alarm_level, x.vals, {UNCHECKED} AS rule_no))
            ) AS entries""",
            "received",
            f"if(remembers, {_last_three_expr('signal')}, NULL) AS memory",
        )
    )


def get_cleaning_alarms(despiked_df: DataFrame) -> DataFrame:
    """Return the alarms from `despike_water`, as samples with ``cause`` 'range' or 'burst'."""

    def build_alarm(pos: str, sample: str, cause: str) -> str:
        level = f"if({_out_of_range_expr(sample)}, {OUT_OF_RANGE_LEVEL}, {sample}.alarm_level)"
        return f"""struct({pos} AS pos, {sample}.time_ms AS time_ms, {level} AS alarm_level,
            {sample}.vals AS vals, '{cause}' AS cause)"""

    burst_positions = f"""aggregate(
        entries,
        struct(0 AS run, cast(array() AS array<int>) AS found),
        (seen, x) -> struct(
            if(x.rule_no = {RAMP}, seen.run + 1, 0) AS run,
            if(x.rule_no = {RAMP} AND (seen.run + 1) % {BURST_LENGTH} = 0,
               array_append(seen.found, x.pos), seen.found) AS found),
        seen -> seen.found)"""
    alarms_expr = f"""concat(
        transform(filter(received, x -> {_out_of_range_expr("x")}), x -> {build_alarm("x.pos", "x", "range")}),
        transform({burst_positions}, p -> {build_alarm("p", "received[p - 2]", "burst")}))"""
    # Lambdas are interpreted per sample, so first filter out packets that cannot raise an alarm.
    n_ramps = f"size(entries) - size(array_remove(entries.rule_no, {RAMP}))"
    may_alarm = f"""{n_ramps} >= {BURST_LENGTH}
        OR get(array_min(received.vals), 0) < settings.range_min
        OR get(array_max(received.vals), 0) > settings.range_max"""
    alarms_df = (
        despiked_df.where(_HAS_BURR_BOUNDS)
        .where(may_alarm)
        .withColumn("entries", F.expr(alarms_expr))
    )
    return explode_samples(alarms_df.drop("received", "memory"))

"""Legacy despiking: replace the first implausible jump with the last good (reference) sample.

A sample is plausible if its value, or its difference from the reference sample, lies strictly
between ``burr_min`` and ``burr_max``. After one replacement the sensor is flagged as disturbed, and
further jumps pass through until a sample is plausible by its difference again.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.operators.latch import (
    ABOVE_EMPTY,
    EMPTY,
    Latch,
    PacketSamples,
    LatchRule,
    run_latch,
)
from citygauge.operators.series import Series
from citygauge.schemas import SAMPLE_FIELDS, SENSOR_KEY, SENSOR_FIELDS

_REFERENCE_TYPE = f"struct<packet_id bigint, pos int, sample struct<{SAMPLE_FIELDS}>>"
STATE_FIELDS = (
    f"{SENSOR_FIELDS}, memory struct<kept {_REFERENCE_TYPE}, disturbed boolean>"
)

# Latch rule numbers, which identify why a sample became the reference.
_FIRST, _NEAR, _INSIDE = 1, 2, 3


def _bisect_float32(
    predicate: Callable[[np.ndarray], np.ndarray], count: int
) -> np.ndarray:
    """Binary search, per element, for the smallest float32 that satisfies a monotonic predicate."""

    def rank_to_float(rank: np.ndarray) -> np.ndarray:
        magnitude = np.abs(rank).astype(np.int32).view(np.float32)
        return np.where(rank < 0, -magnitude, magnitude)

    high = np.full(count, np.float32(np.inf).view(np.int32), np.int64)
    low = -high
    with np.errstate(over="ignore"):
        while (high - low > 1).any():
            middle = (low + high + 1) // 2
            is_satisfied = predicate(rank_to_float(middle))
            low, high = np.where(is_satisfied, low, middle), np.where(
                is_satisfied, middle, high
            )
    return rank_to_float(high)


def _reference_rules(packets: pa.RecordBatch) -> tuple[np.ndarray, list[LatchRule]]:
    """Build the latch rules that track the reference sample's value."""
    samples = PacketSamples(packets)
    values, low, high = (
        samples.v,
        samples.of_packet("burr_min"),
        samples.of_packet("burr_max"),
    )
    in_bounds = (low < values) & (values < high)
    out_of_bounds = ~(in_bounds | np.isnan(low) | np.isnan(high))
    # Find the range of reference values for which each sample's difference is within bounds. Use
    # binary search rather than arithmetic to match the rounding of float32 subtraction exactly.
    reference_low, reference_high = np.zeros((2, len(values)), np.float32)
    outliers, low, high = values[out_of_bounds], low[out_of_bounds], high[out_of_bounds]
    reference_low[out_of_bounds] = _bisect_float32(
        lambda reference: outliers - reference < high, len(outliers)
    )
    reference_high[out_of_bounds] = _bisect_float32(
        lambda reference: outliers - reference <= low, len(outliers)
    )
    return samples.sizes, [
        LatchRule(EMPTY, ABOVE_EMPTY, values, applies=~in_bounds),
        LatchRule(reference_low, reference_high, values, applies=out_of_bounds),
        LatchRule(EMPTY, np.inf, values, applies=in_bounds),
    ]


_REFERENCE_LATCH = Latch(
    _reference_rules,
    reads=("entries", "burr_min", "burr_max"),
    highest="array_max(flatten(entries.vals))",
)

_REFERENCE_POS = (
    f"array_max(transform(fired, (rule, pos) -> if(rule >= {_FIRST}, pos, NULL)))"
)
_LAST_REFERENCE = """coalesce(kept,
    if(kept_pos IS NULL, NULL, (packet_id, kept_pos AS pos, entries[kept_pos] AS sample)))"""
# In-bounds samples leave the disturbed flag unchanged; all others set or clear it.
_FLAG_CHANGES = f"""filter(
    transform(fired, (rule, pos) -> struct(pos, rule, rule != {_NEAR} AS jumps)),
    x -> x.rule != {_INSIDE} AND burr_min IS NOT NULL AND burr_max IS NOT NULL)"""
_FIRST_JUMPS = """filter(flag_changes, (x, i) ->
    x.jumps AND NOT coalesce(get(flag_changes, i - 1).jumps, disturbed_before, false)).pos"""
# Within a packet, the sample preceding a first jump is always plausible, so it is the reference.
_CLEANED_ENTRIES = f"""transform(
    transform(entries, (own, i) -> if(
        fired[i] < {_NEAR} AND array_contains(first_jumps, i),
        struct(coalesce(get(entries, i - 1), kept_before.sample, own) AS shown, true AS held),
        struct(own AS shown, false AS held))),
    x -> struct(x.shown.time_ms, x.shown.alarm_level, x.shown.vals, x.held))"""
_UNCHANGED_ENTRIES = (
    "transform(entries, e -> struct(e.time_ms, e.alarm_level, e.vals, false AS held))"
)


def despike_legacy(
    packets: DataFrame, arrivals: Series, state_df: DataFrame | None = None
) -> DataFrame:
    """Despike the ``entries`` of packets with ``settings``, flagging replaced samples as ``held``.

    ``memory`` contains the sensor's reference sample and disturbed flag after each packet. Pass its
    last value per sensor as `state_df` for the next batch.
    """
    null_state_exprs = (
        f"cast(NULL AS {_REFERENCE_TYPE}) AS kept",
        "boolean(NULL) AS disturbed",
    )
    df = packets.selectExpr(
        "*", "settings.burr_min", "settings.burr_max", *null_state_exprs
    )
    if state_df is not None:
        seed_df = state_df.selectExpr(
            *SENSOR_KEY, "array(memory.kept.sample) AS entries", "memory.*"
        )
        df = arrivals.extend(df, seed_df)
    df = (
        run_latch(df, arrivals, _REFERENCE_LATCH)
        .withColumn("flag_changes", F.expr(_FLAG_CHANGES))
        .withColumn(
            "disturbed",
            F.expr("nvl(try_element_at(flag_changes, -1).jumps, disturbed)"),
        )
        .withColumn("kept_pos", F.expr(_REFERENCE_POS))
        .withColumn("kept", F.expr(_LAST_REFERENCE))
    )
    return (
        arrivals.previous(
            df, kept_before=F.col("kept"), disturbed_before=F.col("disturbed")
        )
        .where("packet_id IS NOT NULL")
        .withColumn("first_jumps", F.expr(_FIRST_JUMPS))
        .selectExpr(
            *packets.drop("entries", arrivals.cuts.column).columns,
            f"if(size(first_jumps) > 0, {_CLEANED_ENTRIES}, {_UNCHANGED_ENTRIES}) AS entries",
            "struct(nvl(kept, kept_before) AS kept, nvl(disturbed, disturbed_before) AS disturbed) "
            "AS memory",
        )
    )

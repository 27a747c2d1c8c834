"""Classify samples into alarm levels: 1 is the most severe, 3 the least severe and 0 no alarm.

All comparisons are strict, so a value exactly on a bound matches neither adjacent range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.functions.clock import DAY_MS, floor_to
from citygauge.operators.calibration import subtract_zero_offset
from citygauge.operators.columns import with_columns_no_pushdown
from citygauge.operators.configuration import BOUND_KEYS
from citygauge.operators.packets import explode_samples

IS_BREACH = "classified AND alarm_level > 0"

# Predicates on the six bound columns. Drain wells may have upper bounds only.
IS_MISSING_LOWER_BOUND = "(down1 IS NULL OR down2 IS NULL OR down3 IS NULL)"
IS_MISSING_BOUND = f"(up1 IS NULL OR up2 IS NULL OR up3 IS NULL OR (sector != 'drain' AND {IS_MISSING_LOWER_BOUND}))"

_BANDS = {k: f"down{k} < v AND v < up{k}" for k in (1, 2, 3)}
_ONE_SIDED_BANDS = {k: f"v < up{k}" for k in (1, 2, 3)}
_ALARM_ZONES = {
    1: "v > up1 OR v < down1",
    2: "(up2 < v AND v < up1) OR (down1 < v AND v < down2)",
    3: "(up3 < v AND v < up2) OR (down2 < v AND v < down3)",
}


def _first_matching_level(
    conditions: dict[int, str], order: tuple[int, ...] = (1, 2, 3)
) -> str:
    return f"CASE {' '.join(f'WHEN {conditions[level]} THEN {level}' for level in order)} ELSE 0 END"


_ALARM_LEVEL_EXPR = f"""
    CASE WHEN NOT classified THEN alarm_level
         WHEN {IS_MISSING_BOUND} THEN NULL
         WHEN sector IN ('bridge', 'water') THEN {_first_matching_level(_ALARM_ZONES)}
         WHEN sector = 'legacy' THEN {_first_matching_level(_ALARM_ZONES, order=(3, 2, 1))}
         WHEN {IS_MISSING_LOWER_BOUND} THEN {_first_matching_level(_ONE_SIDED_BANDS)}
         ELSE {_first_matching_level(_BANDS)}
    END"""

NO_MATCH = -1
_SLOT_NUMBERS_EXPR = """
    CASE WHEN slots IS NULL OR (sector = 'legacy' AND slots[0].bounds.up1 IS NULL) THEN NULL
         WHEN settings.is_dynamic THEN array_repeat(0, size(entries))
         ELSE transform(entries.time_ms, time -> int(array_position(
             transform(slots, s -> s.start_ms < time - _midnight AND time - _midnight < s.end_ms),
             true)) - 1)
    END"""


def match_slots(packets: DataFrame) -> DataFrame:
    """Match the samples of configured packets to time slots, adding two arrays parallel to entries.

    ``slot_no`` is the index of the first slot containing the sample's time, measured from midnight
    on the polling day, or `NO_MATCH`. It is empty if the sensor has no usable slots.
    ``applied_slot`` is the same array truncated at the first unmatched sample, where grading of
    the packet stops.
    """
    first_unmatched_pos = (
        f"int(array_position(array_append(slot_no, {NO_MATCH}), {NO_MATCH}))"
    )
    return (
        packets.withColumn("_midnight", floor_to("polled_ms", DAY_MS))
        .withColumn("slot_no", F.expr(f"coalesce({_SLOT_NUMBERS_EXPR}, array())"))
        .withColumn(
            "applied_slot", F.expr(f"slice(slot_no, 1, {first_unmatched_pos} - 1)")
        )
        .drop("_midnight")
    )


def grade_packets(packets: DataFrame) -> DataFrame:
    """Explode configured packets into samples and grade them with `grade_samples`."""
    return grade_samples(
        explode_samples(match_slots(packets).drop("slot_no"), "applied_slot")
    )


def grade_samples(samples: DataFrame) -> DataFrame:
    """Subtract the zero offset, set ``alarm_level`` and add ``classified``.

    Bounds come from the sample's ``applied_slot``, falling back to its settings, and are shifted by
    the same offset. A sample without bounds isn't classified and keeps its original level. A sample
    with incomplete bounds gets a null level.
    """
    bounds_expr = "settings.bounds"
    if "applied_slot" in samples.columns:
        bounds_expr = f"coalesce(get(slots, applied_slot).bounds, {bounds_expr})"
    shifted_bounds = [
        f"_bounds.{name} - nvl(settings.zero_value, 0) AS {name}" for name in BOUND_KEYS
    ]
    with_bounds_df = (
        subtract_zero_offset(samples)
        .selectExpr("*", f"{bounds_expr} AS _bounds")
        .selectExpr("*", *shifted_bounds, "_bounds IS NOT NULL AS classified")
    )
    return with_columns_no_pushdown(
        with_bounds_df, alarm_level=F.expr(_ALARM_LEVEL_EXPR)
    ).drop("_bounds", *BOUND_KEYS)

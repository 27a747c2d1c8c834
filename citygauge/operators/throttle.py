"""Per-sensor rate limiting of alarms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from citygauge.operators.latch import EMPTY, Latch, LatchRule, run_latch
from citygauge.operators.series import Series
from citygauge.schemas import SENSOR_KEY, SENSOR_FIELDS

ALARM_INTERVAL_MS = 10_000

STATE_FIELDS = f"{SENSOR_FIELDS}, packet_id bigint, pos int, time_ms bigint"


def _build_throttle_rules(
    candidates: pa.RecordBatch,
) -> tuple[np.ndarray, list[LatchRule]]:
    """Build the rules for a latch whose state is the sample time of the last alarm sent."""
    rtime, time_ms, interval_ms = (
        candidates[name].to_numpy() for name in _LATCH_INPUT_COLUMNS
    )
    return np.ones(candidates.num_rows, int), [
        LatchRule(EMPTY, rtime - interval_ms, time_ms)
    ]


_LATCH_INPUT_COLUMNS = ("rtime", "time_ms", "interval_ms")
_LAST_SENT_LATCH = Latch(
    _build_throttle_rules, reads=_LATCH_INPUT_COLUMNS, highest="time_ms"
)


def throttle(
    candidates: DataFrame, series: Series, state_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``sent`` flag to alarm candidates, which must have an ``interval_ms`` column.

    The first candidate in a series is sent. A later one is sent if its packet's ``rtime`` is more
    than the interval after the ``time_ms`` of the last one sent, regardless of alarm level.
    `state_df` holds that time per sensor from earlier batches.
    """
    df = candidates
    if state_df is not None:
        seed_df = state_df.selectExpr(
            *SENSOR_KEY, "time_ms", "0L AS rtime", "0L AS interval_ms"
        )
        df = df.unionByName(seed_df, allowMissingColumns=True)
    evaluated_df = run_latch(df, series, _LAST_SENT_LATCH).where(
        "packet_id IS NOT NULL"
    )
    return evaluated_df.selectExpr(*candidates.columns, "fired[0] > 0 AS sent")

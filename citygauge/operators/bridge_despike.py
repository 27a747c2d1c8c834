"""Spike removal for bridge signals, based on how long an excursion lasts.

A sample outside the spike bounds (``burr_min``, ``burr_max``) opens a suspect window, which buffers
it and the samples of the next two seconds. The first sample after that closes the window and is
dropped. If the signal has recovered by then, the excursion is a spike and is repaired; otherwise
the buffered samples are released unchanged. They are emitted with the packet that closed the window.
"""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.operators.joins import DimensionTable
from citygauge.operators.latch import (
    ABOVE_EMPTY,
    EMPTY,
    Latch,
    PacketSamples,
    LatchRule,
    run_latch,
)
from citygauge.operators.packets import explode_samples
from citygauge.operators.series import Series
from citygauge.schemas import (
    ARRIVAL_ORDER,
    SAMPLE_COLUMNS,
    SAMPLE_FIELDS,
    SENSOR_FIELDS,
)
from citygauge.session import materialize

WINDOW_MS = 2000

# Only an open window's opening sample is kept as state between batches. Its other buffered samples
# are written to the backlog once and read back only when it closes, however long that takes.
STATE_FIELDS = f"""{SENSOR_FIELDS}, polled_ms bigint, packet_id bigint, pos int, {SAMPLE_FIELDS},
    opened_in bigint"""

# A sample's role is the number of the latch rule it triggers. Buffered samples trigger none.
_HELD, _PASSES, _OPENS, _CLOSES = 0, 1, 2, 3


def _window_rules(packets: pa.RecordBatch) -> tuple[np.ndarray, list[LatchRule]]:
    """Build rules for a latch that stores the open window's deadline, or is empty if none is open."""
    samples = PacketSamples(packets)
    low = samples.of_packet("burr_min")
    high = samples.of_packet("burr_max")
    in_bounds = (
        np.isnan(low) | np.isnan(high) | ((low < samples.v) & (samples.v < high))
    )
    return samples.sizes, [
        LatchRule(EMPTY, ABOVE_EMPTY, EMPTY, applies=in_bounds),
        LatchRule(EMPTY, ABOVE_EMPTY, samples.time_ms + WINDOW_MS, applies=~in_bounds),
        LatchRule(ABOVE_EMPTY, samples.time_ms, EMPTY),
    ]


_WINDOW_LATCH = Latch(
    _window_rules,
    reads=("entries", "burr_min", "burr_max"),
    highest=f"array_max(entries.time_ms) + {WINDOW_MS}",
)

# Spike detection checks the last buffered sample against the upper bound and the closing sample
# against the lower bound.
_CLOSING_SAMPLE = f"""if(role = {_CLOSES}, struct(
    (v_before < burr_max AND v > burr_min) IS TRUE AS is_spike, burr_min, burr_max, pos, packet
), NULL)"""
_OPENING_SAMPLE = (
    f"if(role = {_OPENS}, struct(packet_id, pos, time_ms, opened_in), NULL)"
)
# Repair also uses the closing sample's bounds. Their midpoint is the replacement value until the
# window has an in-bounds sample.
_IS_WITHIN_BOUNDS = "closer.burr_min < v AND v < closer.burr_max"
_REPAIR_VALUE = f"""CASE WHEN {_IS_WITHIN_BOUNDS} THEN v
    WHEN role = {_OPENS} THEN float((closer.burr_min + closer.burr_max) / 2) END"""


def _explode_samples_with_roles(classified_df: DataFrame) -> DataFrame:
    return explode_samples(classified_df, "role").withColumn(
        "pos", F.expr("first_pos + pos")
    )


class Backlog(NamedTuple):
    """A stream's current batch ID and a reader for the samples buffered since a given batch."""

    batch_id: int
    since: Callable[[int], DataFrame]


class BridgeDespiker:
    """Detects and repairs spikes in bridge packets that have a ``settings`` column.

    `state` is the output of `open_windows` for the previous batch, and `backlog` provides the
    output of `newly_held` for all earlier batches.
    """

    def __init__(
        self,
        packets: DataFrame,
        arrivals: Series,
        state: DataFrame | None = None,
        backlog: Backlog | None = None,
    ):
        self._state, self._backlog = state, backlog
        self._series = arrivals.then_by("pos")
        self._identity = [*arrivals.keys, *ARRIVAL_ORDER, "pos"]
        packets = packets.selectExpr(
            "*", "packet_id AS release_packet_id", "polled_ms AS release_polled_ms"
        )
        self._context = packets.drop(
            *self._identity, "entries", arrivals.cuts.column
        ).columns
        packets = packets.selectExpr(
            "*", "0 AS pos", "settings.burr_min", "settings.burr_max"
        )
        packets = packets.withColumn(
            "opened_in", F.lit(backlog and backlog.batch_id).cast("long")
        )
        if state is not None:
            # Replay the opening samples with unsatisfiable bounds so that their windows reopen.
            replayed_df = state.selectExpr(
                *self._identity,
                f"array(struct({', '.join(SAMPLE_COLUMNS)})) AS entries",
                "0D AS burr_min",
                "0D AS burr_max",
                "opened_in",
            )
            packets = self._series.extend(packets, replayed_df)
        classified_df = materialize(run_latch(packets, self._series, _WINDOW_LATCH))
        self._decided = classified_df.withColumnsRenamed(
            {"pos": "first_pos", "fired": "role"}
        )
        self._samples = _explode_samples_with_roles(self._decided)

    def cleaned(
        self, observe: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the pass-through and released samples, with a ``repaired`` flag.

        Each sample keeps its own ``packet_id``, ``polled_ms`` and ``pos``. All other packet columns
        come from its release packet, identified by ``release_packet_id`` and ``release_polled_ms``.
        Evaluating the result passes every packet through `observe` once.
        """
        samples = (
            _explode_samples_with_roles(observe(self._decided))
            if observe
            else self._samples
        )
        passed_df = samples.where(f"role = {_PASSES}").selectExpr(
            *self._identity, *self._context, *SAMPLE_COLUMNS, "false AS repaired"
        )
        released_df = self._held.where("closer IS NOT NULL").selectExpr(
            *self._identity,
            "closer.packet.*",
            "time_ms",
            "alarm_level",
            "if(repaired, concat(array(last_good), slice(vals, 2, size(vals))), vals) AS vals",
            "repaired",
        )
        return passed_df.unionByName(released_df).withColumn("v", F.expr("vals[0]"))

    def windows(self) -> DataFrame:
        """Return one row per suspect window, with its opening and closing samples and outcome."""
        outcome = """CASE any(closer.is_spike)
            WHEN true THEN 'spike' WHEN false THEN 'real' ELSE 'open' END"""
        return self._held.groupBy("opener.packet_id", "opener.pos", "sensor_id").agg(
            F.min("opener.time_ms").alias("opened_ms"),
            F.count("*").alias("n_held"),
            F.min("v").alias("min_v"),
            F.max("v").alias("max_v"),
            F.expr(outcome).alias("outcome"),
            F.count_if("repaired").alias("n_repaired"),
            F.max("closer.packet.release_packet_id").alias("closer_packet_id"),
            F.max("closer.pos").alias("closer_pos"),
        )

    def open_windows(self) -> DataFrame:
        """Return the opening sample of each open window, in the `STATE_FIELDS` schema."""
        return self._still_held(f"role = {_OPENS}")

    def newly_held(self) -> DataFrame:
        """Return this batch's other samples buffered by open windows, in the `STATE_FIELDS` schema."""
        return self._still_held(f"role = {_HELD}")

    def _still_held(self, condition: str) -> DataFrame:
        pending_df = self._held.where(f"closer IS NULL AND {condition}")
        return pending_df.select(*self._identity, *SAMPLE_COLUMNS, "opener.opened_in")

    @cached_property
    def _held(self) -> DataFrame:
        """All buffered samples, with their ``opener``, ``closer`` and replacement value."""
        packet_expr = (
            f"if(role = {_CLOSES}, struct({', '.join(self._context)}), NULL) AS packet"
        )
        df = self._samples.where(f"role != {_PASSES}").selectExpr(
            *self._identity,
            *SAMPLE_COLUMNS,
            "v",
            "role",
            "opened_in",
            "burr_min",
            "burr_max",
            packet_expr,
        )
        series = self._series
        if (backlog_df := self._released_backlog()) is not None:
            # The backlog can be far larger than the batch, so recompute chunk boundaries with it.
            df = df.unionByName(backlog_df, allowMissingColumns=True)
            series = Series.of(df, series.keys, series.order)
        df = series.previous(df, v_before=F.col("v"))
        df = series.following(df, closer=F.expr(_CLOSING_SAMPLE)).where(
            f"role != {_CLOSES}"
        )
        df = series.latest(
            df, opener=F.expr(_OPENING_SAMPLE), last_good=F.expr(_REPAIR_VALUE)
        )
        repaired_expr = (
            f"(closer.is_spike AND NOT ({_IS_WITHIN_BOUNDS})) IS TRUE AS repaired"
        )
        result_columns = ("v", "role", "opener", "closer", "last_good", repaired_expr)
        return materialize(
            df.selectExpr(*self._identity, *SAMPLE_COLUMNS, *result_columns)
        )

    def _released_backlog(self) -> DataFrame | None:
        """Return the backlog samples of earlier windows that close in this batch, if any."""
        if self._state is None or self._state.isEmpty():
            return None
        keys = list(self._series.keys)
        closing_keys = self._samples.where(f"role = {_CLOSES}").select(keys).distinct()
        windows = self._state.join(closing_keys, keys).selectExpr(
            *keys, "opened_in AS closing"
        )
        windows = DimensionTable(windows)
        first_batch_id = windows.table.agg(F.min("closing")).first()[0]
        if first_batch_id is None:
            return None
        backlog_df = self._backlog.since(first_batch_id)
        backlog_series = Series.of(backlog_df, keys, self._series.order)
        released_df = windows.join(
            backlog_df, backlog_series, "left_semi", "opened_in = closing"
        )
        return released_df.selectExpr("*", "vals[0] AS v", f"{_HELD}Y AS role")

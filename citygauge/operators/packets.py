"""Packet operators: sector routing, validation and sample extraction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.operators.series import Series
from citygauge.schemas import ARRIVAL_ORDER, HEADER_COLUMNS, INPUT_TABLES, SENSOR_KEY

QUARANTINE_FIELDS = f"{INPUT_TABLES['packets']}, reason string, bad_pos int"

# The route table has one row per broker topic and is inlined into the query plan.
MAX_ROUTES = 1000

# For hot key detection, a packet contributes one extra probe row per this many samples.
_SAMPLES_PER_PROBE_ROW = 64
_N_SAMPLES = "greatest(size(entries.time_ms), 0)"

_LAST_TIME_MS = 10**13 - 1
_VALID_TIME = f"BETWEEN 0 AND {_LAST_TIME_MS}"
# Spark sorts NaN above infinity, so one comparison rules out both.
_IS_VALID_ENTRY = f"""(
    entry.time_ms {_VALID_TIME}
    AND entry.alarm_level IS NOT NULL
    AND size(entry.vals) > 0
    AND forall(entry.vals, v -> abs(v) < float('inf'))
) IS TRUE"""
# The same check over all entries. A lambda would disable codegen for the filter, making the scan
# copy every packet of every sector before filtering on topic. Nulls are detected through the array
# search functions, which return null instead of false when the array contains a null.
_ALL_ENTRIES_VALID = f"""(
    array_min(entries.time_ms) >= 0 AND array_max(entries.time_ms) <= {_LAST_TIME_MS}
    AND NOT array_contains(entries.time_ms, -1L)
    AND NOT array_contains(array_remove(entries.alarm_level, 0), 0)
    AND NOT array_contains(entries.vals, cast(array() AS array<float>))
    AND NOT arrays_overlap(flatten(entries.vals), array(float('nan'), float('inf'), float('-inf')))
) IS TRUE"""

# Conditions a valid packet must meet, keyed by quarantine reason. The first failure is reported.
_VALIDATION_RULES = {
    "unrouted_topic": "sector IS NOT NULL",
    "no_sensor": "sensor_id IS NOT NULL",
    "bad_rtime": f"rtime {_VALID_TIME}",
    "no_samples": "size(entries) > 0",
    "bad_sample": _ALL_ENTRIES_VALID,
}
IS_VALID = " AND ".join(_VALIDATION_RULES.values())
IS_MEASURED = "data_type = 'PV'"

# Packets materialized for repeated reads may cache the result of `IS_VALID` in this column.
VALIDATED_COLUMN = "_found_sound"


class Route(NamedTuple):
    """A row of the route table."""

    topic: str
    sector: str
    alarm_topic: str


class Routes:
    """Topic routes held as literals, so that sector filters are pushed down to the Parquet scan."""

    def __init__(self, routes: Sequence[Route]):
        self._routes = sorted(routes)

    @classmethod
    def load(cls, routes_df: DataFrame) -> Routes:
        """Load the route table, which must have at most `MAX_ROUTES` rows."""
        rows = routes_df.select(*Route._fields).take(MAX_ROUTES + 1)
        if len(rows) > MAX_ROUTES:
            raise ValueError(f"the route table has more than {MAX_ROUTES} topics")
        return cls([Route(*row) for row in rows])

    def topics(self, sectors: Sequence[str]) -> list[str]:
        """Return the topics routed to the given sectors."""
        return [route.topic for route in self._routes if route.sector in sectors]

    def reads(self, sectors: Sequence[str]) -> Column:
        """Return a predicate that matches rows whose topic belongs to one of the sectors."""
        return F.col("topic").isin(self.topics(sectors))

    def sector(self) -> Column:
        """Look up the sector for each row's topic."""
        return self._by_topic([route.sector for route in self._routes])

    def alarm_topic(self) -> Column:
        """Look up the destination alarm topic for each row's topic."""
        return self._by_topic([route.alarm_topic for route in self._routes])

    def _by_topic(self, values: list[str]) -> Column:
        lookup = F.map_from_arrays(
            F.lit([route.topic for route in self._routes]), F.lit(values)
        )
        return F.try_element_at(lookup.cast("map<string,string>"), "topic")


class PacketLog:
    """A view of received packets for a set of sectors, over stored history or one micro-batch."""

    def __init__(self, received_df: DataFrame, routes: Routes, sectors: Sequence[str]):
        self.routes = routes
        self.sectors = tuple(sectors)
        self.received = received_df.withColumn("sector", routes.sector())
        self.routed = self.received.where(routes.reads(sectors))
        self._is_sound = (
            VALIDATED_COLUMN if VALIDATED_COLUMN in received_df.columns else IS_VALID
        )

    @cached_property
    def sound(self) -> DataFrame:
        """The valid packets of the selected sectors."""
        return self.routed.where(self._is_sound).drop(VALIDATED_COLUMN)

    def checked(self) -> DataFrame:
        """Return all received packets with `VALIDATED_COLUMN`, to skip revalidation once stored."""
        is_valid = F.expr(f"({self._is_sound}) IS TRUE")
        return self.received.withColumn(VALIDATED_COLUMN, is_valid).drop("sector")

    @cached_property
    def arrivals(self) -> Series:
        """The series of packets per sensor, in arrival order."""
        return self.by_arrival(*SENSOR_KEY)

    def of_sectors(self, sectors: Sequence[str]) -> PacketLog:
        """Filter the log to the given sectors, reusing this log's hot key detection."""
        selected_sectors = [sector for sector in self.sectors if sector in sectors]
        if len(selected_sectors) == len(self.sectors):
            return self
        filtered_log = PacketLog(self.received, self.routes, selected_sectors)
        filtered_log.arrivals = self.arrivals.among(
            F.col("sector").isin(selected_sectors)
        )
        return filtered_log

    def without(self, *columns: str) -> PacketLog:
        """Null out the given string header columns, so that they are neither read nor shuffled."""
        null_columns = {name: F.lit(None).cast("string") for name in columns}
        return PacketLog(
            self.received.withColumns(null_columns), self.routes, self.sectors
        )

    def by_arrival(self, *keys: str) -> Series:
        """Return a series of packets partitioned by the header columns `keys`, in arrival order."""
        weight = f"int(1 + {_N_SAMPLES} div {_SAMPLES_PER_PROBE_ROW})"
        n_samples_expr = (
            f"explode(array_repeat({_N_SAMPLES} / {weight}, {weight})) AS n_samples"
        )
        probe_df = self.routed.selectExpr(*keys, *ARRIVAL_ORDER, n_samples_expr)
        return Series.of(probe_df, keys, ARRIVAL_ORDER, "n_samples")

    def by_sample_time(self, *keys: str) -> Series:
        """Return a series of samples partitioned by header `keys`, ordered by time then arrival."""
        probe_df = self.routed.selectExpr(
            *keys,
            "get(entries.time_ms, 0) AS time_ms",
            *ARRIVAL_ORDER,
            f"{_N_SAMPLES} AS n_samples",
        )
        return Series.of(
            probe_df, keys, ["time_ms", *ARRIVAL_ORDER], "n_samples"
        ).then_by("pos")

    def samples(self) -> DataFrame:
        """Return the samples of the valid packets."""
        return explode_samples(self.sound)

    def readings(self) -> DataFrame:
        """Return the samples of valid packets that hold measured values rather than summaries."""
        return explode_samples(self.sound.where(IS_MEASURED))

    def quarantined(self) -> DataFrame:
        """Return every invalid received packet in full, with ``reason`` and ``bad_pos``."""
        cases = [
            f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
            for reason, rule in _VALIDATION_RULES.items()
        ]
        first_invalid_pos = (
            f"array_position(transform(entries, entry -> {_IS_VALID_ENTRY}), false) - 1"
        )
        return (
            self.received.where(f"({self._is_sound}) IS NOT TRUE")
            .withColumn("reason", F.expr(f"CASE {' '.join(cases)} END"))
            .withColumn(
                "bad_pos",
                F.expr(f"if(reason = 'bad_sample', int({first_invalid_pos}), NULL)"),
            )
            .drop("sector", VALIDATED_COLUMN)
        )


def explode_samples(packets_df: DataFrame, *array_columns: str) -> DataFrame:
    """Explode packets to one row per entry, with packet columns, entry fields, ``pos`` and ``v``.

    `array_columns` names arrays that are parallel to the entries; each row gets its own element.
    Cleaned entries carry their own ``pos``, which is used instead of the array index.
    """
    has_pos_field = "pos" in packets_df.schema["entries"].dataType.elementType.names
    packet_columns = [
        name for name in packets_df.columns if name not in ("entries", *array_columns)
    ]
    zipped_expr = (
        f"arrays_zip(entries, {', '.join(array_columns)})"
        if array_columns
        else "entries"
    )
    # For an inner explode Catalyst adds a size filter, which would compute derived arrays twice.
    exploded_df = packets_df.selectExpr(
        *packet_columns, f"posexplode_outer({zipped_expr}) AS (_index, _item)"
    )
    samples_df = exploded_df.where("_index IS NOT NULL").selectExpr(
        *packet_columns,
        *([] if has_pos_field else ["_index AS pos"]),
        "_item.entries.*" if array_columns else "_item.*",
        *[f"_item.{name}" for name in array_columns],
    )
    return samples_df.withColumn("v", F.expr("vals[0]"))


def deduplicate_by_time(
    samples_df: DataFrame, series: Series, value_column: str
) -> DataFrame:
    """Deduplicate samples by key and ``time_ms``, keeping the `value_column` that arrived last.

    `series` comes from `PacketLog.by_sample_time`. ``next_ms`` is the key's next timestamp, if any.
    """
    df = samples_df.select(*series.keys, *series.order, value_column)
    return series.following(df, next_ms=F.col("time_ms")).where(
        "NOT next_ms <=> time_ms"
    )


def content() -> Column:
    """Return a struct of the fields that are identical across duplicate deliveries of a packet."""
    return F.struct("sensor_id", "topic", *HEADER_COLUMNS, "entries")


def content_digest() -> Column:
    """Return the SHA-256 hash of a valid packet's `content`, with -0.0 normalized to 0.0."""
    entries = "transform(entries, e -> (e.time_ms, e.alarm_level, transform(e.vals, v -> v + 0F)))"
    return F.unhex(
        F.sha2(F.to_json(content().withField("entries", F.expr(entries))), 256)
    )

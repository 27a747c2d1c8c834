"""Parsing of the configuration change log and point-in-time configuration lookups.

A sensor's configuration has three items, which change independently:

* ``settings``: spike (burr) bounds, measuring range, zero offset and, for gas and bridge, alarm bounds;
* ``slots``: alarm bounds by time of day;
* ``status``: '3' is live, '2' is on trial, and anything else is disabled.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.functions import strict_json
from citygauge.operators.columns import with_columns_no_pushdown
from citygauge.operators.joins import VersionedDimension
from citygauge.operators.packets import PacketLog
from citygauge.operators.series import Series
from citygauge.schemas import SENSOR_KEY, SENSOR_FIELDS
from citygauge.session import run_concurrently

CHANGE_ORDER = ("changed_ms", "change_id")
CONFIG_ITEMS = ("settings", "slots", "status")
# The items that determine a sample's alarm level.
THRESHOLD_ITEMS = ("settings", "slots")

# JSON keys in a node's body. In the legacy sector, the whole body is the settings object.
SETTINGS_KEYS = {
    "gas": "gas_fixation",
    "bridge": "bridge_dynamic",
    "water": "sensorRangeValue",
}
SLOTS_KEY = "statics"
SLOT_START_KEY = "staTime"
SLOT_END_KEY = "endTime"
LEGACY_SLOTS_KEY = "alarmConfigs"
LEGACY_SLOT_START_KEY = "startTime"
STATUS_KEY = "status"
DYNAMIC_KEY = "dynamic"
BOUND_KEYS = {
    "up1": "alarmFirstLevelUp",
    "down1": "alarmFirstLevelDown",
    "up2": "alarmSecondLevelUp",
    "down2": "alarmSecondLevelDown",
    "up3": "alarmThirdLevelUp",
    "down3": "alarmThirdLevelDown",
}
NUMBER_KEYS = {
    "burr_min": "burrMin",
    "burr_max": "burrMax",
    "range_min": "sensorRangeMin",
    "range_max": "sensorRangeMax",
    "zero_value": "zero",
}

# The sectors that support each settings field. Other sectors ignore its key.
_SECTORS_BY_SETTING = {
    "bounds": "'gas', 'bridge'",
    "burr_min": "'bridge', 'water', 'legacy'",
    "burr_max": "'bridge', 'water', 'legacy'",
    "range_min": "'water', 'legacy'",
    "range_max": "'water', 'legacy'",
    "zero_value": "'bridge', 'legacy'",
    "is_dynamic": "'legacy'",
}


def _double_fields_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


_BOUNDS_FIELD = f"bounds struct<{_double_fields_ddl(BOUND_KEYS)}>"
UPDATE_FIELDS = f"""
    {SENSOR_FIELDS}, changed_ms bigint, change_id bigint,
    settings struct<change_id bigint,
        value struct<{_BOUNDS_FIELD}, {_double_fields_ddl(NUMBER_KEYS)}, is_dynamic boolean>>,
    slots struct<change_id bigint, value array<struct<start_ms bigint, end_ms bigint, {_BOUNDS_FIELD}>>>,
    status struct<change_id bigint, value string>"""

_IS_UPSERT = "change_type IN ('ADDED', 'UPDATED')"


def find_malformed_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct upserts whose body isn't a single valid JSON object."""
    return (
        changes.where(_IS_UPSERT)
        .where(~strict_json.is_valid_object("body_json"))
        .distinct()
    )


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse each change's body into ``settings``, ``slots`` and a list of ``statuses``.

    ``removes`` flags deletions and ``unreadable`` flags malformed bodies. Neither has a payload.
    """
    body = F.when(
        F.expr(_IS_UPSERT) & strict_json.is_valid_object("body_json"),
        F.col("body_json"),
    )
    # A node with its sector-specific key is a sensor node, and its status list is ignored.
    is_status_node = "if(sector IN ('heat', 'drain'), slot_list IS NULL, given IS NULL)"
    is_last_for_sensor = "NOT mention.sensor_id <=> get(mentions, i + 1).sensor_id"
    return with_columns_no_pushdown(
        changes.withColumn("body", body),
        given=_parse_settings_object(),
        slot_list=_parse_slot_list(),
        mentions=F.when(
            strict_json.may_have_key("body", STATUS_KEY), _parse_sorted_statuses()
        ),
    ).selectExpr(
        "sector",
        "node_name",
        *CHANGE_ORDER,
        "change_type = 'REMOVED' AS removes",
        f"{_IS_UPSERT} AND body IS NULL AS unreadable",
        f"if(given IS NULL, NULL, {_build_settings_expr('given')}) AS settings",
        f"""if(size(slot_list) > 0 AND forall(slot_list, slot -> slot IS NOT NULL),
            transform(slot_list, s -> (s.start_ms, s.end_ms, {_bounds("s")} AS bounds)),
            NULL) AS slots""",
        f"""if({is_status_node} AND mentions IS NOT NULL,
            filter(mentions, (mention, i) -> {is_last_for_sensor}), array()) AS statuses""",
    )


def extract_sensor_updates(parsed_changes: DataFrame) -> DataFrame:
    """Return one row per change and affected sensor, in the `UPDATE_FIELDS` schema.

    An item is null if the change doesn't modify it, and has a null value if the change clears it.
    """
    # Legacy slots are part of the settings, so every valid body overwrites them.
    node_update = """named_struct(
        'sensor_id', node_name,
        'settings', if(removes OR settings IS NOT NULL, (change_id, settings AS value), NULL),
        'slots', if(removes OR slots IS NOT NULL OR (sector = 'legacy' AND settings IS NOT NULL),
                    (change_id, slots AS value), NULL),
        'status', NULL)"""
    status_updates = """transform(statuses, listed -> named_struct(
        'sensor_id', listed.sensor_id, 'settings', NULL, 'slots', NULL,
        'status', (change_id, listed.status AS value)))"""
    return (
        parsed_changes.selectExpr(
            "sector",
            *CHANGE_ORDER,
            f"inline(concat(array({node_update}), {status_updates}))",
        )
        .where("settings IS NOT NULL OR slots IS NOT NULL OR status IS NOT NULL")
        .select(*SENSOR_KEY, *CHANGE_ORDER, *CONFIG_ITEMS)
    )


class ConfigurationHistory:
    """The configuration of all sensors over time. Duplicate updates are harmless."""

    def __init__(self, updates: DataFrame):
        self.updates = updates

    @classmethod
    def from_changes(cls, changes: DataFrame) -> ConfigurationHistory:
        """Build the history from a change log."""
        return cls(extract_sensor_updates(parse_changes(changes)))

    def only(self, items: Sequence[str]) -> ConfigurationHistory:
        """Keep only `items` and null out the others, which makes the history cheaper to join."""
        excluded_fields = [
            field
            for field in self.updates.schema
            if field.name in {*CONFIG_ITEMS} - {*items}
        ]
        if not excluded_fields:
            return self
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in excluded_fields
        }
        return ConfigurationHistory(
            self.updates.dropna("all", subset=list(items)).withColumns(null_columns)
        )

    def since(self, time_ms: int) -> ConfigurationHistory:
        """Return the history without the updates that were already superseded at `time_ms`."""
        # Keep the sensor key out of the struct so that sensor filters are pushed down to the scan.
        sort_key = F.struct(*CHANGE_ORDER)
        update = F.struct(self.updates.drop(*SENSOR_KEY).columns)
        latest_updates = F.array(
            [
                F.max_by(update, F.when(F.isnotnull(item), sort_key))
                for item in CONFIG_ITEMS
            ]
        )
        effective_df = (
            self.updates.where(f"changed_ms <= {time_ms}")
            .groupBy(*SENSOR_KEY)
            .agg(F.array_distinct(F.array_compact(latest_updates)).alias("lasts"))
            .select(*SENSOR_KEY, F.inline("lasts"))
            .select(self.updates.columns)
        )
        return ConfigurationHistory(
            effective_df.union(self.updates.where(f"changed_ms > {time_ms}"))
        )

    def attach(self, log: PacketLog) -> DataFrame:
        """Join the log's valid packets to each configuration item as of their poll time.

        ``<item>_change_id`` identifies the change that set the item.
        """
        history = self._history.among(F.col("sector").isin(*log.sectors))
        return _unpack_config_columns(history.attach(log.sound, log.arrivals))

    def build_history(self) -> VersionedDimension:
        """Eagerly build the versioned dimension that `attach` joins to."""
        return self._history

    def prepare_sequences(self, log: PacketLog) -> None:
        """Build the history and chunk the log's arrivals concurrently, for rules that need both."""
        run_concurrently(
            self.updates.sparkSession, self.build_history, lambda: log.arrivals.is_cut
        )

    def attach_for_sequences(self, log: PacketLog) -> DataFrame:
        """Like `attach`, but also chunk the log's arrivals concurrently, for order-dependent rules."""
        self.prepare_sequences(log)
        return self.attach(log)

    def current(self) -> DataFrame:
        """Return one row per sensor, with the latest value of each item."""
        update_series = Series.of(self.updates, SENSOR_KEY, CHANGE_ORDER)
        return _unpack_config_columns(update_series.final(self.updates, *CONFIG_ITEMS))

    def item_changes(self) -> DataFrame:
        """Return one row per change, sensor and ``item``; ``is_live`` is false if it was cleared."""
        unpivot_expr = """inline(array(
            ('settings' AS item, settings IS NOT NULL AS touched,
                settings.value IS NOT NULL AS is_live),
            ('slots' AS item, slots IS NOT NULL AND sector != 'legacy' AS touched,
                slots.value IS NOT NULL AS is_live),
            ('status' AS item, status IS NOT NULL AS touched, true AS is_live)))"""
        return (
            self.updates.selectExpr(*SENSOR_KEY, *CHANGE_ORDER, unpivot_expr, "status")
            .where("touched")
            .withColumn("status", F.expr("if(item = 'status', status.value, NULL)"))
            .drop("touched")
        )

    @cached_property
    def _history(self) -> VersionedDimension:
        return VersionedDimension(self.updates, SENSOR_KEY, *CHANGE_ORDER)


def _unpack_config_columns(df: DataFrame) -> DataFrame:
    columns = {
        "settings_change_id": "if(settings.value IS NULL, NULL, settings.change_id)",
        "slots_change_id": "if(slots.value IS NULL OR sector = 'legacy', NULL, slots.change_id)",
        "status_change_id": "status.change_id",
        **{item: f"{item}.value" for item in CONFIG_ITEMS},
    }
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})


def _parse_body_field(key: str, json_type: str, body: Column | str = "body") -> Column:
    """Parse one field of the body separately, so that a type mismatch can't affect the others."""
    return strict_json.parse_strict(body, f"{key} {json_type}")[key]


def _parse_settings_object() -> Column:
    """Parse the sector's settings object, using the union of all sectors' keys."""
    numeric_keys = {**BOUND_KEYS, **NUMBER_KEYS}
    json_schema = (
        f"struct<{_double_fields_ddl(numeric_keys.values())}, {DYNAMIC_KEY} boolean>"
    )
    settings = F.when(
        F.expr("sector = 'legacy'"), strict_json.parse_strict("body", json_schema)
    )
    for sector, key in SETTINGS_KEYS.items():
        settings = settings.when(
            F.expr(f"sector = '{sector}'"), _parse_body_field(key, json_schema)
        )
    return settings.cast(
        f"struct<{_double_fields_ddl(numeric_keys)}, is_dynamic boolean>"
    )


def _parse_slot_list() -> Column:
    def slots_ddl(start: str, end: str, bounds: Iterable[str]) -> str:
        return (
            f"array<struct<{start} bigint, {end} bigint, {_double_fields_ddl(bounds)}>>"
        )

    def parse_slots(key: str, start_key: str) -> Column:
        raw_slots = _parse_body_field(
            key, slots_ddl(start_key, SLOT_END_KEY, BOUND_KEYS.values())
        )
        return raw_slots.cast(slots_ddl("start_ms", "end_ms", BOUND_KEYS))

    slots = F.when(
        F.expr("sector = 'legacy'"),
        parse_slots(LEGACY_SLOTS_KEY, LEGACY_SLOT_START_KEY),
    )
    standard_slots = parse_slots(SLOTS_KEY, SLOT_START_KEY)
    return slots.when(F.expr("sector IN ('water', 'heat', 'drain')"), standard_slots)


def _parse_sorted_statuses() -> Column:
    """Parse the valid entries of the status list, sorted by sensor and then by list position."""
    blanked_elements = _parse_body_field(
        STATUS_KEY, "array<string>", strict_json.blank_string_values("body")
    )
    objects = F.transform(
        strict_json.filter_json_objects(
            _parse_body_field(STATUS_KEY, "array<string>"), blanked_elements
        ),
        lambda text: F.map_entries(
            strict_json.parse_strict(text, "map<string, variant>")
        ),
    )
    status_entries = F.transform(
        F.flatten(F.array_compact(objects)),
        lambda entry, index: F.struct(
            entry.key.alias("sensor_id"),
            index.alias("place"),
            strict_json.variant_to_code(entry.value).alias("status"),
        ),
    )
    return F.sort_array(
        F.filter(status_entries, lambda entry: F.isnotnull(entry.status))
    )


def _bounds(source: str) -> str:
    return f"struct({', '.join(f'{source}.{name}' for name in BOUND_KEYS)})"


def _build_settings_expr(source: str) -> str:
    values = {name: f"{source}.{name}" for name in _SECTORS_BY_SETTING} | {
        "bounds": _bounds(source)
    }
    fields = [
        f"if(sector IN ({_SECTORS_BY_SETTING[n]}), {v}, NULL) AS {n}"
        for n, v in values.items()
    ]
    return f"struct({', '.join(fields)})"

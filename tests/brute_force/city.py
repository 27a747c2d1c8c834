"""Load a dataset's tables and replay the monitors over them one sample at a time."""

import json
import math
import re
from collections import defaultdict
from functools import cached_property

import numpy as np
import pyarrow.parquet as pq

DAY_MS = 86_400_000
HEADER_COLUMNS = (
    "location_id terminal_id sensor_no rtime sensor_type data_type monitoring".split()
)
BANDED = ("gas", "heat", "drain")
RINGED = ("water", "bridge", "legacy")
BOUND_KEYS = {
    f"{side.lower()}{k}": f"alarm{name}Level{side}"
    for k, name in enumerate(("First", "Second", "Third"), 1)
    for side in ("Up", "Down")
}
BURR_KEYS = {"burr_min": "burrMin", "burr_max": "burrMax"}
RANGE_KEYS = {"range_min": "sensorRangeMin", "range_max": "sensorRangeMax"}
ZERO_KEYS = {"zero_value": "zero"}
SETTINGS = {
    "gas": ("gas_fixation", BOUND_KEYS),
    "bridge": ("bridge_dynamic", BOUND_KEYS | BURR_KEYS | ZERO_KEYS),
    "water": ("sensorRangeValue", BURR_KEYS | RANGE_KEYS),
    "legacy": (None, BURR_KEYS | RANGE_KEYS | ZERO_KEYS),
}


class Record(dict):
    """A row with attribute access to its columns. Missing columns return None."""

    __getattr__ = dict.get

    def but(self, **overrides):
        return Record(self, **overrides)

    def pick(self, *columns):
        return {column: self.get(column) for column in columns}


def f32(value):
    return float(np.float32(value))


def group_by(rows, *keys):
    """Group rows by one column's value or a tuple of several, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(map(row.get, keys)) if len(keys) > 1 else row.get(keys[0])].append(
            row
        )
    return groups


def arrival(row):
    return row.polled_ms, row.packet_id, row.pos or 0


def samples(packets):
    return [
        packet.but(pos=pos, v=entry["vals"][0], **entry)
        for packet in packets
        for pos, entry in enumerate(packet.entries)
    ]


def parse_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return typed_or_none(value, dict)


def typed_or_none(value, *types):
    return value if type(value) in types else None


def numbers(json_obj, keys):
    values = {
        name: typed_or_none(json_obj.get(key), int, float) for name, key in keys.items()
    }
    return Record(
        {
            name: None if value is None else float(value)
            for name, value in values.items()
        }
    )


def parse_change(change):
    """Return the config change with settings, slots and statuses parsed from its JSON body."""
    is_upsert = change.change_type in ("ADDED", "UPDATED")
    body = parse_json_object(change.body_json) if is_upsert else None
    change = change.but(unreadable=is_upsert and body is None, statuses={})
    if body is None:
        return change
    is_legacy = change.sector == "legacy"
    if change.sector in SETTINGS:
        key, fields = SETTINGS[change.sector]
        raw_settings = body if is_legacy else typed_or_none(body.get(key), dict)
        if raw_settings is not None:
            is_dynamic = typed_or_none(body.get("dynamic"), bool) if is_legacy else None
            change["settings"] = numbers(raw_settings, fields).but(
                is_dynamic=is_dynamic
            )
    raw_slots = typed_or_none(
        body.get("alarmConfigs" if is_legacy else "statics"), list
    )
    has_slots = change.sector in ("water", "heat", "drain", "legacy")
    if has_slots and raw_slots and all(type(slot) is dict for slot in raw_slots):
        change["slots"] = [
            numbers(slot, BOUND_KEYS).but(
                start_ms=typed_or_none(
                    slot.get("startTime" if is_legacy else "staTime"), int
                ),
                end_ms=typed_or_none(slot.get("endTime"), int),
            )
            for slot in raw_slots
        ]
    sector_config = raw_slots if change.sector in ("heat", "drain") else change.settings
    if sector_config is None:
        for status_map in typed_or_none(body.get("status"), list) or []:
            for sensor_id, status in (typed_or_none(status_map, dict) or {}).items():
                if type(status) in (str, int):
                    change.statuses[sensor_id] = str(status)
    return change


def find_validation_error(packet):
    """Return (reason, sample position) for an invalid packet, or None for a valid one."""

    def is_valid_timestamp(ms):
        return ms is not None and 0 <= ms < 10**13

    for reason, failed in (
        ("unrouted_topic", packet.sector is None),
        ("no_sensor", packet.sensor_id is None),
        ("bad_rtime", not is_valid_timestamp(packet.rtime)),
        ("no_samples", not packet.entries),
    ):
        if failed:
            return reason, None
    for pos, entry in enumerate(packet.entries):
        complete = (
            entry
            and is_valid_timestamp(entry["time_ms"])
            and entry["alarm_level"] is not None
        )
        if not (complete and entry["vals"]):
            return "bad_sample", pos
        if any(v is None or not math.isfinite(v) for v in entry["vals"]):
            return "bad_sample", pos
    return None


def get_burr_bounds(sample):
    bounds = tuple((sample.settings or {}).get(name) for name in BURR_KEYS)
    return None if None in bounds else bounds


def is_within_bounds(value, bounds):
    return bounds[0] < value < bounds[1]


def zeroed(sample):
    offset = (sample.settings or {}).get("zero_value")
    if offset is None:
        n_adjusted = 0
    elif sample.sector == "legacy":
        n_adjusted = len(sample.vals) == 1
    else:
        n_adjusted = {"PV": 1, "S10M": 3 if sample.pos == 0 else 0}.get(
            sample.data_type, 0
        )
    vals = [
        f32(v - f32(offset)) if i < n_adjusted else v for i, v in enumerate(sample.vals)
    ]
    return sample.but(vals=vals, v=vals[0], zeroed=bool(n_adjusted))


def assign_slots(rows):
    """Yield each row with its slot_no and outcome. Rows must be in packet order."""
    stopped_packet_ids = set()
    for row in rows:
        slots, slot_no = row.slots, None
        if not slots or (row.sector == "legacy" and slots[0].up1 is None):
            outcome = "no_slots"
        else:
            offset_ms = row.time_ms - row.polled_ms // DAY_MS * DAY_MS
            matching = [
                i
                for i, slot in enumerate(slots)
                if None not in (slot.start_ms, slot.end_ms)
                and slot.start_ms < offset_ms < slot.end_ms
            ]
            slot_no = (
                0
                if row.settings and row.settings.is_dynamic
                else min(matching, default=None)
            )
            outcome = "stopped" if row.packet_id in stopped_packet_ids else "matched"
            if slot_no is None:
                outcome = "no_match"
                stopped_packet_ids.add(row.packet_id)
        yield row.but(slot_no=slot_no, outcome=outcome)


def compute_level(sector, x, bounds, offset):
    uppers, lowers = (
        [bounds[f"{side}{k}"] for k in (1, 2, 3)] for side in ("up", "down")
    )
    if sector == "drain" and None in lowers:
        lowers = [-math.inf] * 3
    if None in uppers + lowers:
        return None
    uppers, lowers = [upper - offset for upper in uppers], [
        lower - offset for lower in lowers
    ]
    if sector in BANDED:
        conditions = [lower < x < upper for lower, upper in zip(lowers, uppers)]
    else:
        conditions = [x > uppers[0] or x < lowers[0]]
        conditions += [
            uppers[k] < x < uppers[k - 1] or lowers[k - 1] < x < lowers[k]
            for k in (1, 2)
        ]
    levels = [k for k, is_met in enumerate(conditions, 1) if is_met]
    return (max if sector == "legacy" else min)(levels, default=0)


def assign_levels(rows):
    """Apply the zero offset and assign an alarm level to each row. Rows must be in packet order."""
    result = []
    for row in map(zeroed, assign_slots(rows)):
        if row.sector in ("gas", "bridge"):
            bounds = row.settings
        else:
            bounds = row.slots[row.slot_no] if row.outcome == "matched" else None
        if bounds is not None:
            offset = (row.settings or {}).get("zero_value") or 0.0
            row["alarm_level"] = compute_level(row.sector, row.v, bounds, offset)
        classified = bounds is not None
        result.append(
            row.but(classified=classified, breach=classified and bool(row.alarm_level))
        )
    return result


def with_sample_values(row, source, **overrides):
    """Return a copy of `row` with the time, alarm level and values of the `source` sample."""
    row = row.but(**source.pick("time_ms", "alarm_level", "vals")).but(**overrides)
    return row.but(v=row.vals[0])


def despike_bridge(signal):
    """Despike one bridge sensor's signal and return (cleaned rows, suspect windows)."""
    rows, windows, idx = [], [], 0
    while idx < len(signal):
        opener = signal[idx]
        if not get_burr_bounds(opener) or is_within_bounds(
            opener.v, get_burr_bounds(opener)
        ):
            rows.append(opener.but(release_packet_id=opener.packet_id, repaired=False))
            idx += 1
            continue
        past_window = (
            i
            for i in range(idx, len(signal))
            if signal[i].time_ms > opener.time_ms + 2000
        )
        end = next(past_window, len(signal))
        buffer, idx = signal[idx:end], end + 1
        values = [sample.v for sample in buffer]
        window = opener.but(
            n_held=len(buffer), min_v=min(values), max_v=max(values), n_repaired=0
        )
        if end == len(signal):
            windows.append(
                window.but(outcome="open", closer_packet_id=None, closer_pos=None)
            )
            break
        closer = signal[end]
        bounds = get_burr_bounds(closer)
        is_spike = bool(bounds) and values[-1] < bounds[1] and closer.v > bounds[0]
        for i, sample in enumerate(buffer):
            repaired = is_spike and not is_within_bounds(sample.v, bounds)
            vals = sample.vals
            if repaired:
                fill_values = [f32(sum(bounds) / 2)] + [
                    v for v in values[:i] if is_within_bounds(v, bounds)
                ]
                vals = [fill_values[-1], *vals[1:]]
                window["n_repaired"] += 1
            sample_key = sample.pick("packet_id", "pos")
            released = closer.but(
                release_packet_id=closer.packet_id, repaired=repaired, **sample_key
            )
            rows.append(with_sample_values(released, sample, vals=vals))
        closer_key = {"closer_packet_id": closer.packet_id, "closer_pos": closer.pos}
        windows.append(
            window.but(outcome="spike" if is_spike else "real", **closer_key)
        )
    return rows, windows


def despike_water(signal):
    """Despike one water sensor's signal and return (cleaned rows, range and burst alarms)."""
    rows, alarms, history = [], [], []
    for packet in group_by(signal, "packet_id").values():
        settings = packet[0].settings
        if not get_burr_bounds(packet[0]):
            rows += [sample.but(rule_no=0) for sample in packet]
            continue
        low, high = settings.range_min, settings.range_max
        out_of_range = {
            x.pos
            for x in packet
            if None not in (low, high) and (x.v < low or x.v > high)
        }
        flagged = [x.but(alarm_level=9) if x.pos in out_of_range else x for x in packet]
        alarms += [flagged[pos].but(cause="range") for pos in out_of_range]
        ramp_length = 0
        for x in (x for x in packet if x.pos not in out_of_range):
            history.append(x)
            if len(history) < 4:
                continue
            v0, v1, v2 = (sample.v for sample in history[-4:-1])
            in_tolerance = [
                abs(f32(delta)) <= abs(settings.burr_max)
                for delta in (v1 - v0, v2 - v0, v2 - v1)
            ]
            rule_no = [
                *in_tolerance,
                f32(f32(v1 - v0) * f32(v2 - v1)) >= 0,
                True,
            ].index(True) + 1
            if rule_no in (2, 5):
                value = f32(f32(v0 + v2) / 2) if rule_no == 2 else v0
                rows.append(with_sample_values(x, x, vals=[value], rule_no=rule_no))
            else:
                rows.append(with_sample_values(x, history[-3], rule_no=rule_no))
            ramp_length = ramp_length + 1 if rule_no == 4 else 0
            if ramp_length and ramp_length % 5 == 0:
                alarms.append(with_sample_values(x, flagged[x.pos - 2], cause="burst"))
    return rows, alarms


def despike_legacy(signal):
    """Despike one legacy sensor's signal and return (cleaned rows, an empty list)."""
    rows, last_good, can_hold = [], signal[0], True
    for x in signal:
        bounds, held = get_burr_bounds(x), False
        if bounds and is_within_bounds(x.v, bounds):
            last_good = x
        elif bounds and is_within_bounds(f32(x.v - last_good.v), bounds):
            last_good, can_hold = x, True
        elif bounds:
            held, can_hold = can_hold, False
        rows.append(with_sample_values(x, last_good if held else x, held=held))
    return rows, []


DESPIKERS = {"bridge": despike_bridge, "water": despike_water, "legacy": despike_legacy}


def apply_throttle(candidates, interval_ms):
    """Yield each candidate alarm with a ``sent`` flag, rate-limited per sensor."""
    last_sent = {}
    for row in candidates:
        sent = row.rtime > last_sent.get(row.sensor_id, -math.inf) + interval_ms
        if sent:
            last_sent[row.sensor_id] = row.time_ms
        yield row.but(sent=sent)


def float_text(value):
    value = np.float32(value)
    if value == 0 or 1e-3 <= abs(float(value)) < 1e7:
        return np.format_float_positional(value, trim="0")
    mantissa, exponent = np.format_float_scientific(value, trim="0").split("e")
    return f"{mantissa}E{int(exponent)}"


class CityDataset:
    """The input tables in a directory, plus cached intermediate results shared by several jobs."""

    def __init__(self, folder, **overrides):
        self.folder = str(folder)
        self._replaced = overrides

    def but(self, **tables):
        """Return a copy of the dataset with the given tables overridden."""
        return CityDataset(self.folder, **self._replaced | tables)

    def table(self, name):
        if name in self._replaced:
            return list(self._replaced[name])
        return [
            Record(row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def packets(self):
        routes = {route.topic: route for route in self.table("topic_routes")}
        packets = [
            packet.but(**routes.get(packet.topic, {}))
            for packet in self.table("packets")
        ]
        return sorted(
            (packet.but(fault=find_validation_error(packet)) for packet in packets),
            key=arrival,
        )

    @cached_property
    def changes(self):
        deduped = {change.change_id: change for change in self.table("config_changes")}
        ordered = sorted(deduped.values(), key=lambda c: (c.changed_ms, c.change_id))
        return [parse_change(change) for change in ordered]

    @cached_property
    def item_changes(self):
        """Change events for each config item, grouped by sensor and in change order."""
        events = []
        for change in self.changes:
            base_event = change.but(sensor_id=change.node_name)
            for item in (
                ("settings",) if change.sector == "legacy" else ("settings", "slots")
            ):
                if change.change_type == "REMOVED" or item in change:
                    events.append(
                        base_event.but(item=item, is_live=item in change, status=None)
                    )
            for sensor_id, status in change.statuses.items():
                status_event = base_event.but(sensor_id=sensor_id, status=status)
                events.append(status_event.but(item="status", is_live=True))
        return group_by(events, "sector", "sensor_id")

    def in_force(self, sector, sensor_id, as_of_ms=math.inf):
        events = self.item_changes.get((sector, sensor_id), [])
        latest = {event.item: event for event in events if event.changed_ms <= as_of_ms}
        active = defaultdict(
            Record, {item: event for item, event in latest.items() if event.is_live}
        )
        config = Record()
        for item in ("settings", "slots", "status"):
            config.update(
                {
                    item: active[item].get(item),
                    f"{item}_change_id": active[item].change_id,
                }
            )
        return (
            config.but(slots=active["settings"].slots) if sector == "legacy" else config
        )

    @cached_property
    def current(self):
        """Sensors that still have settings or slots after all changes are applied."""
        sensors = [
            self.in_force(s, i).but(sector=s, sensor_id=i) for s, i in self.item_changes
        ]
        return [sensor for sensor in sensors if sensor.settings or sensor.slots]

    @cached_property
    def sound(self):
        result = []
        for packet in (packet for packet in self.packets if not packet.fault):
            packet = packet.but(
                **self.in_force(packet.sector, packet.sensor_id, packet.polled_ms)
            )
            is_live = packet.status in (None, "3")
            is_trial = packet.status == "2"
            is_signal = packet.sector != "bridge" or packet.data_type == "PV"
            can_alarm = is_live or (is_trial and packet.sector in ("gas", "water"))
            flags = {
                "to_store": is_signal and (is_live or is_trial),
                "to_alarm": is_signal and can_alarm,
            }
            result.append(
                packet.but(is_signal=is_signal, to_processed=is_live, **flags)
            )
        return result

    @cached_property
    def samples(self):
        return samples(self.sound)

    @cached_property
    def readings(self):
        return [sample for sample in self.samples if sample.data_type == "PV"]

    @cached_property
    def levels(self):
        """Signal samples before despiking, with alarm levels assigned."""
        return assign_levels(sample for sample in self.samples if sample.is_signal)

    @cached_property
    def despiked(self):
        """The two output lists of each sector's despiker, keyed by sector."""
        results = {sector: ([], []) for sector in DESPIKERS}
        eligible = [
            sample
            for sample in self.samples
            if sample.to_store and sample.sector in RINGED
        ]
        for (sector, _), signal in group_by(eligible, "sector", "sensor_id").items():
            for acc, output in zip(results[sector], DESPIKERS[sector](signal)):
                acc += output
        return results

    @cached_property
    def cleaned(self):
        """Cleaned samples sent to the store from all sectors, with alarm levels assigned."""
        passthrough = [
            sample
            for sample in self.samples
            if sample.to_store and sample.sector in BANDED
        ]
        return assign_levels(
            passthrough + [row for rows, _ in self.despiked.values() for row in rows]
        )

    @cached_property
    def alarms(self):
        breaches = [
            r.but(cause="threshold") for r in self.cleaned if r.to_alarm and r.breach
        ]
        bridge_alarms = apply_throttle(
            (row for row in breaches if row.sector == "bridge"), 10_000
        )
        other_alarms = [row for row in breaches if row.sector != "bridge"]
        return (
            other_alarms
            + [row for row in bridge_alarms if row.sent]
            + self.despiked["water"][1]
        )

    @cached_property
    def details(self):
        forwarded = self.cleaned + [
            zeroed(row) for row in self.samples if not row.is_signal
        ]
        processed = [
            row.but(cause="processed") for row in forwarded if row.to_processed
        ]
        return (
            [row.but(out_topic=row.topic + "-DR", cause="raw") for row in self.samples]
            + [row.but(out_topic=row.topic + "-PRO") for row in processed]
            + [row.but(out_topic=row.alarm_topic) for row in self.alarms]
        )

    @cached_property
    def store(self):
        members = self.table("latest_members")
        for row in self.cleaned:
            skew = row.time_ms - row.polled_ms
            if row.sector == "gas" or (
                skew <= 0 if row.sector in BANDED else abs(skew) <= 600_000
            ):
                vals = row.vals if row.sector in BANDED else row.vals[:1]
                text = "_".join([str(row.time_ms), *map(float_text, vals)])
                members.append(row.but(member_text=text, score_ms=row.time_ms))
        retained = []
        for rows in group_by(members, "sector", "sensor_id").values():
            deduped = {row.member_text: row for row in rows}.values()
            ranked = sorted(
                deduped, key=lambda m: (m.score_ms, m.member_text), reverse=True
            )
            retained += [
                member.but(rank_no=rank) for rank, member in enumerate(ranked[:1000], 1)
            ]
        return retained

    @cached_property
    def rules(self):
        rules = {}
        decimal_re = r" *(-?\d+(?:\.\d+)?) *"
        for document in sorted(self.table("quality_docs"), key=lambda d: d.qdoc_id):
            for location_id, raw_rules in (
                parse_json_object(document.body_json) or {}
            ).items():
                for rule in [
                    rule
                    for rule in typed_or_none(raw_rules, list) or []
                    if type(rule) is dict
                ][:1]:
                    fields = Record(
                        {key: typed_or_none(value, str) for key, value in rule.items()}
                    )
                    limits = re.fullmatch(
                        f"{decimal_re},{decimal_re}", fields.range or "", re.ASCII
                    )
                    frequency = re.fullmatch(
                        r"\d{1,9}", fields.frequency or "", re.ASCII
                    )
                    rules[location_id] = Record(
                        location_id=location_id,
                        qdoc_id=document.qdoc_id,
                        bridge_id=fields.bridgeid,
                        monitoring_code=fields.monitoringcode,
                        equipment_name=fields.equipmentname,
                        min_range=limits and float(limits[1]),
                        max_range=limits and float(limits[2]),
                        frequency_ms=frequency and (int(frequency[0]) or None),
                    )
        return rules

    @cached_property
    def ruled(self):
        """Valid bridge packets inner-joined to their quality rule on ``location_id``."""
        bridge_packets = [packet for packet in self.sound if packet.sector == "bridge"]
        return [
            p.but(**self.rules[p.location_id])
            for p in bridge_packets
            if p.location_id in self.rules
        ]

"""Reference implementations of every job with an exact result. Rows may include extra columns."""

import hashlib
import re
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise, product

from tests.brute_force import wire
from tests.brute_force.city import (
    BANDED,
    BOUND_KEYS,
    DAY_MS,
    HEADER_COLUMNS,
    RINGED,
    Record,
    f32,
    float_text,
    assign_levels,
    group_by,
    samples,
    apply_throttle,
    assign_slots,
    zeroed,
)

SENSOR = ("sector", "sensor_id")
CELL = ("row_key", "col_family", "qualifier")
LONG_MAX = 2**63 - 1


def to_datetime(ms):
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def format_timestamp(ms):
    return f"{to_datetime(ms):%Y-%m-%d %H:%M:%S}:{ms % 1000:03d}"


def column(rows, name):
    return [row[name] for row in rows]


def span(rows, name):
    return {"first_ms": min(column(rows, name)), "last_ms": max(column(rows, name))}


def n_distinct(rows, name):
    return len(set(column(rows, name)))


def of_sectors(rows, *sectors):
    return [row for row in rows if row.sector in sectors]


def groups(rows, *names):
    return group_by(rows, *names).values()


def runs(rows, name):
    """Pair each run of consecutive rows sharing a column value with the next row (empty at the end)."""
    all_runs = [list(run) for _, run in groupby(rows, lambda row: row[name])]
    return [(run, next_run[0]) for run, next_run in pairwise([*all_runs, [Record()]])]


def deduplicate_by_time(rows):
    return sorted(
        {row.time_ms: row for row in rows}.values(), key=lambda row: row.time_ms
    )


def content(packet):
    entries = tuple(
        (e["time_ms"], e["alarm_level"], tuple(e["vals"])) for e in packet.entries
    )
    return (*packet.pick("sensor_id", "topic", *HEADER_COLUMNS).values(), entries)


def packet_quarantine(city):
    return [
        p.but(reason=p.fault[0], bad_pos=p.fault[1]) for p in city.packets if p.fault
    ]


def packet_routing(city):
    return city.sound


def packet_config_asof(city):
    return city.sound


def raw_detail_archive(city):
    return [
        row.but(out_topic=row.topic + "-DR", sample_day=to_datetime(row.time_ms).date())
        for row in city.samples
    ]


def raw_detail_encode(city):
    return [
        row.but(
            record_key=row.sensor_id, payload_hex=wire.encode_detail_record(row).hex()
        )
        for row in raw_detail_archive(city)
    ]


def resent_packets(city):
    for first, *duplicates in groups(
        [p.but(content=content(p)) for p in city.sound], "content"
    ):
        for copy_no, duplicate in enumerate(duplicates, 2):
            lag_ms = duplicate.polled_ms - first.polled_ms
            yield duplicate.but(
                first_packet_id=first.packet_id, copy_no=copy_no, lag_ms=lag_ms
            )


def stream_resend_filter(city):
    last_seen = {}
    for packet in city.sound:
        if packet.polled_ms - last_seen.get(content(packet), float("-inf")) > 600_000:
            yield packet.but(n_samples=len(packet.entries))
        last_seen[content(packet)] = packet.polled_ms


def wire_ingest_job(city):
    null_fields = dict.fromkeys([*HEADER_COLUMNS, "time_ms", "alarm_level", "vals"])
    for record, *_ in groups(city.table("wire_records"), "record_id"):
        packet = wire.decode_packet(record.payload)
        row = record.but(**null_fields, pos=-1, decoded=packet is not None).but(
            **packet or {}
        )
        yield from [
            row.but(pos=pos, **e) for pos, e in enumerate(row.entries or [])
        ] or [row]


def config_current(city):
    fields = "start_ms end_ms burr_min burr_max range_min range_max zero_value is_dynamic".split()
    for sensor in city.current:
        row = sensor.but(**dict.fromkeys([*fields, *BOUND_KEYS])).but(
            **sensor.settings or {}
        )
        slots = [
            row.but(slot_no=i, **slot) for i, slot in enumerate(sensor.slots or [])
        ]
        yield from slots or [row.but(slot_no=-1)]


def config_audit(city):
    for row in config_current(city):
        problems = {}
        if row.slot_no >= 0 or row.sector in ("gas", "bridge"):
            upper = [row.up1, row.up2, row.up3]
            lower = [row.down1, row.down2, row.down3]
            if row.sector in RINGED:
                chains = [lower + upper[::-1]]
            else:
                chains = (
                    [upper]
                    if row.sector == "drain" and None in lower
                    else list(zip(lower, upper))
                )
            if any(None in chain for chain in chains):
                problems["missing_bound"] = True
            else:
                problems["crossed_bounds"] = any(
                    a >= b for c in chains for a, b in pairwise(c)
                )
        if row.slot_no >= 0 and not row.is_dynamic:
            problems["dead_slot"] = (
                None in (row.start_ms, row.end_ms) or row.start_ms >= row.end_ms
            )
        yield from (
            row.but(problem=problem) for problem, found in problems.items() if found
        )
        sensor_problems = {
            "no_burr": row.sector in RINGED and None in (row.burr_min, row.burr_max),
            "no_zero": row.sector in ("bridge", "legacy") and row.zero_value is None,
            "no_slots": row.sector in ("water", "legacy") and not row.slots,
        }
        if row.slot_no <= 0:
            yield from (
                row.but(problem=p, slot_no=-1)
                for p, found in sensor_problems.items()
                if found
            )


def stream_config_upsert(city):
    items = [
        rows for events in city.item_changes.values() for rows in groups(events, "item")
    ]
    return [rows[-1] for rows in items if any(column(rows, "is_live"))]


def config_history(city):
    for events, item in product(city.item_changes.values(), ("settings", "slots")):
        changes = [*group_by(events, "item")[item], Record()]
        versions = [
            (change, next_change)
            for change, next_change in pairwise(changes)
            if change.is_live
        ]
        for version_no, (change, next_change) in enumerate(versions, 1):
            yield change.but(
                piece=item,
                version_no=version_no,
                valid_from_ms=change.changed_ms,
                valid_to_ms=next_change.changed_ms,
                ended_by={True: "replaced", False: "removed"}.get(next_change.is_live),
            )


def sensor_status_periods(city):
    for events in city.item_changes.values():
        for run, next_row in runs(group_by(events, "item")["status"], "status"):
            yield run[0].but(
                valid_from_ms=run[0].changed_ms, valid_to_ms=next_row.changed_ms
            )


def config_change_effects(city):
    for change in city.changes:
        effects = {
            "removed": change.change_type == "REMOVED",
            "unreadable": change.unreadable,
            "applied": change.settings or change.slots or change.statuses,
            "ignored": True,
        }
        yield change.but(
            effect=next(effect for effect, applies in effects.items() if applies),
            sets_settings="settings" in change,
            sets_slots="slots" in change and change.sector != "legacy",
            n_statuses=len(change.statuses),
        )


def config_coverage(city):
    packets = group_by(city.sound, *SENSOR)
    configured = set(group_by(city.current, *SENSOR))
    for sensor in {*packets, *configured}:
        coverage = "configured" if sensor in configured else "unconfigured"
        yield Record(
            zip(SENSOR, sensor),
            n_packets=len(packets[sensor]),
            n_unconfigured=sum(not p.settings and not p.slots for p in packets[sensor]),
            coverage=coverage if packets[sensor] else "unused",
        )


def slot_day_coverage(city):
    for sensor in of_sectors(city.current, "water", "heat", "drain"):
        intervals = [(slot.start_ms, slot.end_ms) for slot in sensor.slots or []]
        bounded = {i: pair for i, pair in enumerate(intervals) if None not in pair}
        boundaries = {0, DAY_MS} | {
            t for a, b in bounded.values() for t in (a, a + 1, b) if 0 < t < DAY_MS
        }
        segments = []
        for t, next_t in pairwise(sorted(boundaries)):
            covering = [i for i, (start, end) in bounded.items() if start < t < end]
            segments.append(
                Record(length=next_t - t, covering=covering, is_gap=not covering)
            )
        gaps = [
            sum(column(run, "length"))
            for run, _ in runs(segments, "is_gap")
            if run[0].is_gap
        ]
        if intervals:
            yield sensor.but(
                n_slots=len(intervals),
                covered_ms=sum(
                    segment.length for segment in segments if segment.covering
                ),
                overlap_ms=sum(
                    segment.length for segment in segments if len(segment.covering) > 1
                ),
                longest_gap_ms=max(gaps, default=0),
                n_unreachable=len(intervals)
                - len({s.covering[0] for s in segments if s.covering}),
            )


def bridge_despike(city):
    return city.despiked["bridge"][0]


def bridge_suspect_windows(city):
    return [
        window.but(opened_ms=window.time_ms) for window in city.despiked["bridge"][1]
    ]


def water_despike(city):
    return city.despiked["water"][0]


def water_cleaning_alarms(city):
    return city.despiked["water"][1]


def legacy_despike(city):
    return city.despiked["legacy"][0]


def despike_impact(city):
    outputs = group_by(
        [row for rows, _ in city.despiked.values() for row in rows], *SENSOR
    )
    inputs = [row for row in of_sectors(city.samples, *RINGED) if row.to_store]
    for sensor, rows in group_by(inputs, *SENSOR).items():
        before = column(rows, "v")
        after = column(outputs[sensor], "v")
        yield rows[0].but(
            n_in=len(before),
            n_out=len(after),
            n_replaced=sum(
                r.repaired or r.held or r.rule_no in (2, 5) for r in outputs[sensor]
            ),
            min_in=min(before),
            max_in=max(before),
            min_out=min(after, default=None),
            max_out=max(after, default=None),
        )


def zero_calibration(city):
    return map(zeroed, of_sectors(city.samples, "bridge", "legacy"))


def slot_match(city):
    return assign_slots(of_sectors(city.samples, "water", "heat", "drain", "legacy"))


def band_levels(city):
    return of_sectors(city.levels, *BANDED)


def ring_levels(city):
    return [row.but(x=row.v) for row in of_sectors(city.levels, *RINGED)]


def muted_breaches(city):
    for rows in groups(
        [r for r in city.levels if r.breach and not r.to_alarm], *SENSOR, "status"
    ):
        n_severe = column(rows, "alarm_level").count(1)
        yield rows[0].but(n_muted=len(rows), n_grave=n_severe, **span(rows, "time_ms"))


def group_classified_by_sensor(city):
    return groups(
        [r for r in city.levels if r.classified and r.alarm_level is not None], *SENSOR
    )


def breach_episodes(city):
    for rows in group_classified_by_sensor(city):
        for run, next_row in runs(rows, "breach"):
            if run[0].breach:
                yield run[0].but(
                    start_ms=run[0].time_ms,
                    end_ms=run[-1].time_ms,
                    n_samples=len(run),
                    first_level=run[0].alarm_level,
                    worst_level=min(column(run, "alarm_level")),
                    cleared_ms=next_row.time_ms,
                )


def level_transitions(city):
    for rows in group_classified_by_sensor(city):
        transitions = [
            a.but(
                from_level=a.alarm_level,
                to_level=b.alarm_level,
                ms=b.time_ms - a.time_ms,
            )
            for a, b in pairwise(deduplicate_by_time(rows))
        ]
        for group in groups(
            [t for t in transitions if t.ms <= 3_600_000], "from_level", "to_level"
        ):
            yield group[0].but(n_steps=len(group), total_ms=sum(column(group, "ms")))


def threshold_backtest(city):
    def get_level(row):
        return row.alarm_level if row.classified and row.alarm_level is not None else -1

    reconfigured = [
        p.but(**city.in_force(p.sector, p.sensor_id)) for p in city.sound if p.is_signal
    ]
    pairs = [
        old.but(old_level=get_level(old), new_level=get_level(new))
        for old, new in zip(city.levels, assign_levels(samples(reconfigured)))
    ]
    return [
        r[0].but(n_samples=len(r))
        for r in groups(pairs, *SENSOR, "old_level", "new_level")
    ]


def alarm_throttle_sweep(city):
    candidates = [row for row in of_sectors(city.levels, "bridge") if row.breach]
    for interval_ms in (1000, 10_000, 60_000):
        for rows in groups(apply_throttle(candidates, interval_ms), "sensor_id"):
            sent = [row for row in rows if row.sent]
            yield rows[0].but(
                interval_ms=interval_ms,
                n_candidates=len(rows),
                n_sent=len(sent),
                n_grave_dropped=sum(
                    row.alarm_level == 1 and not row.sent for row in rows
                ),
                last_sent_ms=sent[-1].time_ms,
            )


def gas_monitor_job(city):
    return of_sectors(city.details, "gas")


def heat_monitor_job(city):
    return of_sectors(city.details, "heat")


def drain_monitor_job(city):
    return of_sectors(city.details, "drain")


def water_monitor_job(city):
    return of_sectors(city.details, "water")


def bridge_monitor_job(city):
    return of_sectors(city.details, "bridge")


def legacy_monitor_job(city):
    return of_sectors(city.details, "legacy")


def city_backfill_job(city):
    details = [row.but(rtime_day=to_datetime(row.rtime).date()) for row in city.details]
    for rows in groups(details, "sector", "out_topic", "rtime_day"):
        yield rows[0].but(
            n_rows=len(rows),
            n_sensors=n_distinct(rows, "sensor_id"),
            n_raised=sum((row.alarm_level or 0) > 0 for row in rows),
            **span(rows, "time_ms"),
        )


def alarm_feed(city):
    return city.alarms


def stream_live_config_alarms(city):
    for row in of_sectors(city.alarms, *BANDED):
        yield row.but(
            change_id=row["settings_change_id" if row.settings else "slots_change_id"]
        )


def alarm_daily_rollup(city):
    alarms = [row.but(alarm_day=to_datetime(row.time_ms).date()) for row in city.alarms]
    totals = [
        row.but(alarm_day=None, sector=s) for row in alarms for s in (row.sector, None)
    ]
    for rows in groups(alarms + totals, "sector", "alarm_day"):
        kind_counts = Counter(
            row.alarm_level if row.cause == "threshold" else row.cause for row in rows
        )
        sensor_counts = Counter(column(rows, "sensor_id"))
        top_sensor_id = min(
            sensor_counts, key=lambda sensor_id: (-sensor_counts[sensor_id], sensor_id)
        )
        yield rows[0].but(
            n_alarms=len(rows),
            **{f"n_level{k}": kind_counts[k] for k in (1, 2, 3)},
            n_range=kind_counts["range"],
            n_burst=kind_counts["burst"],
            n_sensors=len(sensor_counts),
            top_sensor_id=top_sensor_id,
            top_alarms=sensor_counts[top_sensor_id],
        )


def alarm_context(city):
    readings = group_by(city.readings, "sensor_id")
    signals = {
        sensor_id: [(r.time_ms, r.v) for r in rows]
        for sensor_id, rows in readings.items()
    }
    for alarm in city.alarms:
        alarm_ms, signal = alarm.time_ms, signals.get(alarm.sensor_id, [])
        before = [v for time_ms, v in signal if alarm_ms - 60_000 <= time_ms < alarm_ms]
        after = [v for time_ms, v in signal if alarm_ms < time_ms <= alarm_ms + 60_000]
        yield alarm.but(
            n_before=len(before),
            mean_before=statistics.fmean(before) if before else None,
            n_after=len(after),
            mean_after=statistics.fmean(after) if after else None,
        )


def alarm_incidents(city):
    alarms = [
        row.but(
            number=i,
            site=None if row.location_id is None else row.location_id.split("#")[0],
        )
        for i, row in enumerate(city.alarms)
    ]
    adjacency = {alarm.number: set() for alarm in alarms}
    with_site = [alarm for alarm in alarms if alarm.site is not None]
    for grouped, max_gap_ms in (
        (groups(alarms, *SENSOR), 3_600_000),
        (groups(with_site, "site"), 60_000),
    ):
        for rows in grouped:
            for (a, a_ms), (b, b_ms) in combinations(
                [(r.number, r.time_ms) for r in rows], 2
            ):
                if abs(a_ms - b_ms) <= max_gap_ms:
                    adjacency[a].add(b)
                    adjacency[b].add(a)
    while adjacency:
        rows, stack = [], [next(iter(adjacency))]
        while stack:
            if (node := stack.pop()) in adjacency:
                rows.append(alarms[node])
                stack += adjacency.pop(node)
        representative = min(rows, key=lambda row: (row.packet_id, row.pos, row.cause))
        n_sensors = n_distinct(rows, "sensor_id")
        yield representative.but(
            n_alarms=len(rows), n_sensors=n_sensors, **span(rows, "time_ms")
        )


def stream_alarm_floods(city):
    windowed = [
        row.but(window_ms=(row.rtime // 120_000 - offset) * 120_000)
        for row, offset in product(city.alarms, range(5))
        if row.terminal_id is not None
    ]
    for rows in groups(windowed, "terminal_id", "window_ms"):
        if len(rows) > 10:
            n_severe = column(rows, "alarm_level").count(1)
            n_sensors = n_distinct(rows, "sensor_id")
            yield rows[0].but(n_alarms=len(rows), n_grave=n_severe, n_sensors=n_sensors)


def latest_store_merge(city):
    return of_sectors(city.store, *BANDED)


def latest_store_merge_cleaned(city):
    return of_sectors(city.store, *RINGED)


def latest_store_read(city):
    decimal_pattern = re.compile(r"-?\d+(\.\d+)?(E[-+]?\d+)?", re.ASCII)
    for rows in groups(city.table("latest_members"), *SENSOR):
        for seq_no, row in enumerate(
            sorted(rows, key=lambda r: (r.score_ms, r.member_text)), 1
        ):
            time_text, *fields = row.member_text.split("_")
            yield row.but(
                seq_no=seq_no,
                time_ms=(
                    int(time_text)
                    if re.fullmatch(r"\d{1,18}", time_text, re.ASCII)
                    else None
                ),
                vals=[
                    f32(field) if decimal_pattern.fullmatch(field) else None
                    for field in fields
                ],
            )


def ruled_readings(city, required_field):
    return samples(
        p for p in city.ruled if p.data_type == "PV" and p[required_field] is not None
    )


def row_key(reading):
    salt = hashlib.md5(reading.bridge_id.encode()).hexdigest()[:6]
    return f"{salt}:{reading.location_id}:{LONG_MAX - reading.time_ms}"


def archive_bulk_load(city):
    for rows in groups(ruled_readings(city, "bridge_id"), "location_id", "time_ms"):
        latest = rows[-1]
        yield latest.but(
            row_key=row_key(latest), version_ms=latest.polled_ms, n_versions=len(rows)
        )


def request_matches_cell(request, cell):
    if request.col_family is None:
        return True
    return request.col_family == cell.col_family and request.qualifier in (
        None,
        cell.qualifier,
    )


def archive_mutation_job(city):
    mutations = sorted(
        city.table("cell_mutations"), key=lambda mutation: mutation.mutation_id
    )
    puts = [m for m in mutations if m.kind == "PUT"]
    puts = [put for put in puts if None not in put.pick(*CELL, "cell_value").values()]
    deletes = group_by([m for m in mutations if m.kind == "DELETE"], "row_key")
    stored = [cell.but(mutation_id=None) for cell in city.table("archive_cells")]
    for *_, cell in groups(stored + puts, *CELL, "version_ms"):
        tombstones = [
            delete
            for delete in deletes[cell.row_key]
            if request_matches_cell(delete, cell)
        ]
        if all(delete.version_ms < cell.version_ms for delete in tombstones):
            yield cell


def archive_get(city):
    cells = group_by(city.table("archive_cells"), "row_key")
    for request in group_by(city.table("cell_requests"), "kind")["GET"]:
        for versions in groups(
            [c for c in cells[request.row_key] if request_matches_cell(request, c)],
            *CELL,
        ):
            yield max(versions, key=lambda cell: cell.version_ms).but(
                request_id=request.request_id
            )


def archive_range_scan(city):
    cells = group_by(city.table("archive_cells"), "row_key")
    for request in group_by(city.table("cell_requests"), "kind")["SCAN"]:
        start, stop = request.row_key, request.stop_key
        for key in (
            []
            if None in (start, stop)
            else [key for key in cells if start <= key < stop]
        ):
            yield from (cell.but(request_id=request.request_id) for cell in cells[key])


def archive_flat_rows(city):
    for key, cells in group_by(city.table("archive_cells"), "row_key").items():
        parts = re.fullmatch(r"[0-9a-f]{6}:(.+):([0-9]{19})", key, re.DOTALL)
        parts = parts if parts and int(parts[2]) <= LONG_MAX else None
        cells = sorted(cells, key=lambda cell: cell.version_ms)
        latest_values = {
            (cell.col_family, cell.qualifier): cell.cell_value for cell in cells
        }
        yield Record(
            row_key=key,
            location_id=parts and parts[1],
            time_ms=parts and LONG_MAX - int(parts[2]),
            vals_text=latest_values.get(("m", "vals")),
            level_text=latest_values.get(("m", "lvl")),
            note_text=latest_values.get(("info", "note")),
            n_versions=len(cells),
            last_version_ms=cells[-1].version_ms,
        )


def quality_config_load(city):
    return city.rules.values()


def quality_completeness(city):
    for packet in (packet for packet in city.ruled if packet.frequency_ms):
        actual = len(packet.entries)
        expected = 1000 // packet.frequency_ms
        coarse_differs = 1 // actual != packet.frequency_ms // 1000
        if actual != expected or coarse_differs:
            yield packet.but(
                actual_number=actual,
                theory_number=expected,
                count_differs=actual != expected,
                coarse_differs=coarse_differs,
                at_text=format_timestamp(packet.rtime),
            )


def get_packets_with_range(city):
    return [packet for packet in city.ruled if packet.min_range is not None]


def quality_range_violations(city):
    violations = [
        r
        for r in samples(get_packets_with_range(city))
        if r.v < r.min_range or r.v > r.max_range
    ]
    for rows in groups(violations, "packet_id"):
        yield from (
            row.but(at_text=format_timestamp(row.time_ms), n_in_packet=len(rows))
            for row in rows
        )


def quality_timeliness(city):
    for row in samples(get_packets_with_range(city)):
        if not -5000 <= (delay_ms := row.rtime - row.time_ms) <= 10_000:
            times = {
                "send_time": format_timestamp(row.time_ms),
                "received_time": format_timestamp(row.rtime),
            }
            yield row.but(delay_ms=delay_ms, **times)


def quality_interruptions(city):
    for packets in groups(
        [p for p in get_packets_with_range(city) if p.frequency_ms], "location_id"
    ):
        for previous, packet in pairwise(packets):
            prev_ms = previous.entries[-1]["time_ms"]
            next_ms = packet.entries[0]["time_ms"]
            if next_ms - prev_ms > packet.frequency_ms:
                times = {
                    "prev_time": format_timestamp(prev_ms),
                    "next_time": format_timestamp(next_ms),
                }
                yield packet.but(gap_seconds=(next_ms - prev_ms) // 1000, **times)


def bridge_quality_job(city):
    for name, check, time_col, amount_col in (
        ("completeness", quality_completeness, "at_text", "actual_number"),
        ("range", quality_range_violations, "at_text", "v"),
        ("timeliness", quality_timeliness, "send_time", "delay_ms"),
        ("interruption", quality_interruptions, "next_time", "gap_seconds"),
    ):
        for row in check(city):
            fields = {
                "pos": row.pos or 0,
                "at_text": row[time_col],
                "amount": float(row[amount_col]),
            }
            yield row.but(check_name=name, **fields)


def quality_unknown_locations(city):
    for location_id, packets in group_by(
        of_sectors(city.sound, "bridge"), "location_id"
    ).items():
        rule = city.rules.get(location_id, Record())
        required = {
            "no_location": location_id,
            "no_rule": rule.qdoc_id,
            "no_range": rule.min_range,
            "no_frequency": rule.frequency_ms,
        }
        for reason in [reason for reason, value in required.items() if value is None][
            :1
        ]:
            counts = {
                "n_packets": len(packets),
                "n_sensors": n_distinct(packets, "sensor_id"),
            }
            yield packets[0].but(reason=reason, **counts, **span(packets, "polled_ms"))


def with_violations(city):
    violations = group_by(bridge_quality_job(city), "packet_id")
    return [
        p.but(broken=column(violations[p.packet_id], "check_name")) for p in city.ruled
    ]


def quality_cube(city):
    packets = [
        p.but(rtime_day=to_datetime(p.rtime).date()) for p in with_violations(city)
    ]
    dimension_bits = {"bridge_id": 4, "monitoring_code": 2, "rtime_day": 1}
    for grouping_id in range(8):
        rolled_up = {
            name: None for name, bit in dimension_bits.items() if grouping_id & bit
        }
        for rows in groups(
            [packet.but(**rolled_up) for packet in packets], *dimension_bits
        ):
            violation_counts = Counter(name for row in rows for name in row.broken)
            yield rows[0].but(
                rolled=grouping_id,
                n_packets=len(rows),
                n_samples=sum(len(row.entries) for row in rows),
                n_locations=n_distinct(rows, "location_id"),
                n_incomplete=violation_counts["completeness"],
                n_out_of_range=violation_counts["range"],
                n_untimely=violation_counts["timeliness"],
                n_interruptions=violation_counts["interruption"],
                clean_share=sum(not row.broken for row in rows) / len(rows),
            )


def quality_worst_locations(city):
    locations = [
        rows[0].but(n_flawed=sum(bool(row.broken) for row in rows), n_packets=len(rows))
        for rows in groups(with_violations(city), "location_id")
    ]
    candidates = [
        row for row in locations if row.n_flawed and row.bridge_id is not None
    ]
    for rows in groups(candidates, "bridge_id"):
        rows.sort(key=lambda row: (-row.n_flawed, row.n_packets, row.location_id))
        yield from (row.but(rank_no=rank_no) for rank_no, row in enumerate(rows[:3], 1))


def location_availability(city):
    readings = ruled_readings(city, "frequency_ms")
    readings = [row.but(sample_day=to_datetime(row.time_ms).date()) for row in readings]
    for rows in groups(readings, "location_id", "sample_day"):
        intervals = []
        for start in sorted(column(rows, "time_ms")):
            if not intervals or start > intervals[-1][1]:
                intervals.append([start, start])
            intervals[-1][1] = min(
                start + rows[0].frequency_ms, (start // DAY_MS + 1) * DAY_MS
            )
        yield rows[0].but(
            covered_ms=sum(end - start for start, end in intervals),
            n_stretches=len(intervals),
            longest_gap_ms=max(
                (b[0] - a[1] for a, b in pairwise(intervals)), default=0
            ),
        )


def clock_skew_report(city):
    for rows in groups(city.samples, *SENSOR):
        skews, sector = [row.time_ms - row.polled_ms for row in rows], rows[0].sector
        yield rows[0].but(
            n_samples=len(rows),
            n_ahead=sum(
                sector != "gas" and skew > 600_000 * (sector in RINGED)
                for skew in skews
            ),
            n_behind=sum(sector in RINGED and skew < -600_000 for skew in skews),
            min_skew_ms=min(skews),
            max_skew_ms=max(skews),
        )


def terminal_clock_offsets(city):
    packets = [p.but(rtime_day=to_datetime(p.rtime).date()) for p in city.sound]
    packets = [packet for packet in packets if packet.terminal_id is not None]
    for rows in groups(packets, "terminal_id", "rtime_day"):
        lags = [
            packet.rtime - max(column(packet.entries, "time_ms")) for packet in rows
        ]
        median = statistics.median_low(lags)
        yield rows[0].but(
            n_packets=len(rows),
            median_lag_ms=median,
            spread_ms=statistics.median_low(abs(lag - median) for lag in lags),
            verdict=(
                "ahead" if median < -5000 else "behind" if median > 10_000 else "ok"
            ),
        )


def out_of_order_report(city):
    for rows in groups(city.readings, "sensor_id"):
        max_time_ms, lateness = 0, []
        for row in rows:
            max_time_ms = max(max_time_ms, row.time_ms)
            lateness.append(max_time_ms - row.time_ms)
        yield rows[0].but(
            n_readings=len(rows),
            n_late=sum(map(bool, lateness)),
            max_lateness_ms=max(lateness),
            n_repeats=len(rows) - n_distinct(rows, "time_ms"),
            n_conflicts=sum(
                n_distinct(group, "v") > 1 for group in groups(rows, "time_ms")
            ),
        )


def sensor_location_history(city):
    for packets in groups(
        [p for p in city.sound if p.location_id is not None], "sensor_id"
    ):
        for stay_no, (run, next_row) in enumerate(runs(packets, "location_id"), 1):
            times = {"from_ms": run[0].polled_ms, "last_seen_ms": run[-1].polled_ms}
            yield run[0].but(
                stay_no=stay_no, to_ms=next_row.polled_ms, n_packets=len(run), **times
            )


def silent_sensors(city):
    for *_, latest in groups(city.sound, *SENSOR):
        now = city.packets[-1].polled_ms
        status = city.in_force(latest.sector, latest.sensor_id, now).status
        if now - latest.polled_ms > DAY_MS and status in (None, "3", "2"):
            last_seen = {
                "last_packet_id": latest.packet_id,
                "last_polled_ms": latest.polled_ms,
            }
            yield latest.but(
                status=status, silent_ms=now - latest.polled_ms, **last_seen
            )


def heavy_sensors(city):
    bucketed = [
        row.but(hour_ms=row.polled_ms // 3_600_000 * 3_600_000) for row in city.samples
    ]
    for hour_rows in groups(bucketed, "hour_ms"):
        for rows in groups(hour_rows, "sensor_id"):
            if 100 * len(rows) >= 2 * len(hour_rows):
                yield rows[0].but(hour_samples=len(hour_rows), approx_samples=len(rows))


def stream_bridge_throughput(city):
    packets = of_sectors(city.packets, "bridge")
    packets = [
        packet.but(minute_ms=packet.polled_ms // 60_000 * 60_000) for packet in packets
    ]
    for rows in groups(packets, "topic", "minute_ms"):
        valid = [packet for packet in rows if not packet.fault]
        yield rows[0].but(
            n_packets=len(rows),
            n_unsound=len(rows) - len(valid),
            n_samples=sum(len(packet.entries) for packet in valid),
            max_queue_ms=max(
                (packet.polled_ms - packet.rtime for packet in valid), default=None
            ),
        )


def stream_last_reading(city):
    for rows in groups(
        [r for r in city.readings if r.time_ms <= r.polled_ms + 600_000], *SENSOR
    ):
        yield deduplicate_by_time(rows)[-1].but(n_readings=len(rows))


def stream_reporting_sessions(city):
    for packets in groups(
        [p for p in city.sound if p.terminal_id is not None], "terminal_id"
    ):
        sessions = []
        for packet in packets:
            if not sessions or packet.polled_ms - sessions[-1][-1].polled_ms > 600_000:
                sessions.append([])
            sessions[-1].append(packet)
        for rows in sessions:
            yield rows[0].but(
                n_packets=len(rows),
                n_samples=sum(len(packet.entries) for packet in rows),
                n_sensors=n_distinct(rows, "sensor_id"),
                **span(rows, "polled_ms"),
            )


def ten_minute_summaries(city):
    for readings in groups(city.readings, "sensor_id"):
        windowed = [
            r.but(window_ms=r.time_ms // 600_000 * 600_000)
            for r in deduplicate_by_time(readings)
        ]
        for rows in groups(windowed, "window_ms"):
            values = column(rows, "v")
            yield rows[0].but(
                n_readings=len(values),
                min_v=min(values),
                max_v=max(values),
                mean_v=statistics.fmean(values),
                rms_v=statistics.fmean(v * v for v in values) ** 0.5,
                first_v=values[0],
                last_v=values[-1],
            )


def regular_grid_fill(city):
    for readings in groups(of_sectors(city.readings, *BANDED), "sensor_id"):
        points = {}
        for row in deduplicate_by_time(readings):
            next_point = row.time_ms + -row.time_ms % 600_000
            for grid_ms in range(next_point, row.time_ms + 3_600_000, 600_000):
                points[grid_ms] = row
        for grid_ms, row in points.items():
            yield Record(
                row.pick("sensor_id", "v"),
                grid_ms=grid_ms,
                age_ms=grid_ms - row.time_ms,
            )


def stuck_sensor_runs(city):
    for readings in groups(city.readings, "sensor_id"):
        for run, next_row in runs(deduplicate_by_time(readings), "v"):
            if len(run) >= 20:
                yield run[0].but(
                    n_readings=len(run), ongoing=not next_row, **span(run, "time_ms")
                )


def rolling_outliers(city):
    for rows in groups(city.readings, "sensor_id"):
        values = column(rows, "v")
        for i, row in enumerate(rows[30:]):
            history = values[i : i + 30]
            mean = statistics.fmean(history)
            stddev = (sum((v - mean) ** 2 for v in history) / 29) ** 0.5
            if len(set(history)) > 1 and abs(row.v - mean) / stddev > 6:
                yield row.but(mean_v=mean, sd_v=stddev, score=(row.v - mean) / stddev)


def mean_per_second(readings):
    by_second = group_by(
        [Record(second=row.time_ms // 1000, v=row.v) for row in readings], "second"
    )
    return {
        second: statistics.fmean(column(rows, "v"))
        for second, rows in by_second.items()
    }


def align_by_second(a, b):
    """Inner-join two series by second, or return None if fewer than ten seconds match."""
    shared = a.keys() & b.keys()
    return (
        ([a[s] for s in shared], [b[s] for s in shared]) if len(shared) >= 10 else None
    )


def correlation(xs, ys):
    return (
        statistics.correlation(xs, ys)
        if len(set(xs)) > 1 and len(set(ys)) > 1
        else None
    )


def bridge_sensor_correlation(city):
    for readings in groups(ruled_readings(city, "bridge_id"), "bridge_id"):
        series = {
            loc: mean_per_second(rows)
            for loc, rows in group_by(readings, "location_id").items()
        }
        for a, b in combinations(sorted(series), 2):
            if points := align_by_second(series[a], series[b]):
                stats = {
                    "n_seconds": len(points[0]),
                    "correlation": correlation(*points),
                }
                yield readings[0].but(location_a=a, location_b=b, **stats)


def strain_temperature_fit(city):
    for readings in groups(ruled_readings(city, "bridge_id"), "bridge_id"):
        by_type = group_by(readings, "sensor_type")
        temperature = mean_per_second(by_type["temperature"])
        for rows in groups(by_type["strain"], "location_id"):
            points = align_by_second(temperature, mean_per_second(rows))
            if points and len(set(points[0])) > 1:
                fit = statistics.linear_regression(*points)
                r = correlation(*points)
                yield rows[0].but(
                    n_points=len(points[0]), r_squared=r and r * r, **fit._asdict()
                )


def zero_baseline_estimate(city):
    for sensor, rows in group_by(
        of_sectors(city.readings, "bridge", "legacy"), *SENSOR
    ).items():
        values, n_rounds = column(rows, "v"), 0
        while n_rounds < 10 and len(set(values)) > 1:
            mean, stddev = statistics.fmean(values), statistics.stdev(values)
            inliers = [v for v in values if abs(v - mean) <= 3 * stddev]
            if inliers == values:
                break
            values, n_rounds = inliers, n_rounds + 1
        yield rows[0].but(
            n_readings=len(rows),
            n_rounds=n_rounds,
            n_kept=len(values),
            baseline=statistics.fmean(values),
            configured_zero=(city.in_force(*sensor).settings or {}).get("zero_value"),
        )


def masked_escalations(city):
    candidates = [
        row for row in of_sectors(city.cleaned, "bridge") if row.to_alarm and row.breach
    ]
    for rows in groups(apply_throttle(candidates, 10_000), "sensor_id"):
        sent_indices = [i for i, row in enumerate(rows) if row.sent]
        for sent, *suppressed in (
            rows[a:b] for a, b in pairwise([*sent_indices, len(rows)])
        ):
            if masked := [
                row for row in suppressed if row.alarm_level < sent.alarm_level
            ]:
                yield sent.but(
                    n_masked=len(masked),
                    masked_level=min(column(masked, "alarm_level")),
                    first_masked_ms=min(column(masked, "time_ms")),
                )


def config_version_outcomes(city):
    for rows in groups(city.levels, *SENSOR, "settings_change_id", "slots_change_id"):
        levels = Counter(row.alarm_level if row.classified else None for row in rows)
        counts = {f"n_level{k}": levels[k] for k in (1, 2, 3)} | {
            "n_unchecked": levels[None]
        }
        yield rows[0].but(n_samples=len(rows), **counts, **span(rows, "polled_ms"))


def latest_store_health(city):
    for members in groups(city.store, *SENSOR):
        ages = [city.packets[-1].polled_ms - member.score_ms for member in members]
        yield members[0].but(
            n_members=len(ages),
            is_full=len(ages) == 1000,
            n_future=sum(age < 0 for age in ages),
            newest_age_ms=min(ages),
            oldest_age_ms=max(ages),
        )


def archive_serving_job(city):
    cells = [cell.but(origin="stored") for cell in city.table("archive_cells")]
    for row in ruled_readings(city, "bridge_id"):
        cell = Record(row_key=row_key(row), col_family="m", version_ms=row.polled_ms)
        cell_values = {
            "vals": ",".join(map(float_text, row.vals)),
            "lvl": str(row.alarm_level),
        }
        cells += [
            cell.but(qualifier=q, cell_value=v, origin="loaded")
            for q, v in cell_values.items()
        ]
    mutated = archive_mutation_job(city.but(archive_cells=cells))
    updated_city = city.but(
        archive_cells=[cell.but(origin=cell.origin or "put") for cell in mutated]
    )
    yield from (row.but(kind="GET") for row in archive_get(updated_city))
    yield from (row.but(kind="SCAN") for row in archive_range_scan(updated_city))


def detail_records_encode(city):
    for row in (row for row in city.details if row.cause != "raw"):
        record = wire.encode_detail_record(
            row if row.alarm_level is not None else row.but(alarm_level=-1)
        )
        yield row.but(record_key=row.sensor_id, payload_hex=record.hex())


def decode_city_records(city):
    """Return the dataset with its packets replaced by the decoded wire records."""
    records = [record for record, *_ in groups(city.table("wire_records"), "record_id")]
    decoded = [(record, wire.decode_packet(record.payload)) for record in records]
    return city.but(
        packets=[r.but(packet_id=r.record_id, **body) for r, body in decoded if body]
    )


def decode_and_deduplicate_city(city):
    """Return the dataset with its packets replaced by the decoded wire records, excluding resends."""
    return city.but(packets=list(stream_resend_filter(decode_city_records(city))))


def wire_to_alarm_job(city):
    return [
        row.but(record_id=row.packet_id)
        for row in decode_and_deduplicate_city(city).details
    ]


def live_store_serving_job(city):
    valid = [
        packet.but(read_ms=packet.polled_ms // DAY_MS * DAY_MS + DAY_MS)
        for packet in city.sound
    ]
    for read_ms, packets in group_by(valid, "read_ms").items():
        snapshot = city.but(
            packets=[p for p in city.table("packets") if p.polled_ms < read_ms]
        )
        members_by_sensor = group_by(snapshot.store, *SENSOR)
        members = [
            member
            for sensor in group_by(packets, *SENSOR)
            for member in members_by_sensor[sensor]
        ]
        for row in latest_store_read(city.but(latest_members=members)):
            yield row.but(read_ms=read_ms)

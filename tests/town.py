"""Synthetic input data for a small city, covering the edge cases the table schemas allow.

All data is generated for the tests, including the deliberately malformed JSON and payloads. Values
and timestamps use coarse steps, so that they often land exactly on a threshold or limit, or tie.
"""

import hashlib
import json
import math
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citygauge.schemas import INPUT_TABLES
from tests.brute_force import wire
from tests.brute_force.city import BOUND_KEYS, DAY_MS, arrival

MIDNIGHT_MS = 20_000 * DAY_MS
HOUR_MS = 3_600_000
LONG_MAX = 2**63 - 1

TOPICS = {
    "gas": ["t.gas"],
    "heat": ["t.heat"],
    "drain": ["t.drain"],
    "water": ["t.water"],
    "bridge": ["t.deck", "t.pier's/1"],
    "legacy": ["t.old"],
}
ROUTES = [
    {
        "topic": topic,
        "sector": sector,
        "alarm_topic": f"a.{sector.replace('legacy', 'bridge')}",
    }
    for sector, topics in TOPICS.items()
    for topic in topics
]
MALFORMED_JSON = [
    None,
    "",
    "pending",
    "[]",
    "null",
    '{"a": 1',
    "{} {}",
    '{"zero": 1} x',
    "{'a': 1}",
]


def write_table(directory, table_name, rows, part=None):
    """Write rows as a Parquet input table, or as one of its part files if `part` is given."""
    path = Path(directory) / f"{table_name}.parquet"
    if part is not None:
        path = path / f"part-{part:04d}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return path


def append_stream_file(directory, table_name, rows, part):
    """Append a part file, setting its mtime so that streams read files in `part` order."""
    mtime = 1_700_000_000 + part
    os.utime(write_table(directory, table_name, rows, part), (mtime, mtime))


def split_into_three_batches(city, table_name):
    """Split a table's rows into three batches. Packets and wire records are split mid-signal.

    Duplicate wire records go in the last batch, regardless of which batch holds the original.
    """
    rows, duplicates = city.table(table_name), []
    if table_name == "wire_records":
        records_by_id = {row.record_id: row for row in rows}
        duplicates = [row for row in rows if row is not records_by_id[row.record_id]]
        rows = [row.but(packet_id=row.record_id) for row in records_by_id.values()]
    elif table_name != "packets":
        return [rows[i::3] for i in range(3)]
    rows.sort(key=arrival)
    cutoffs_ms = (MIDNIGHT_MS - 2000, MIDNIGHT_MS + 6 * HOUR_MS + 1000)
    first_end, second_end = (
        sum(row.polled_ms < cutoff_ms for row in rows) + 9 for cutoff_ms in cutoffs_ms
    )
    return [
        rows[:first_end][::-1],
        rows[first_end:second_end][::-1],
        rows[second_end:][::-1] + duplicates,
    ]


def write_input_tables(directory, seed=0):
    """Generate all input tables and write them to a directory with their rows shuffled."""
    rng = random.Random(seed)
    packets = _packets(rng)
    cells = _generate_cells(rng)
    tables = {
        "packets": packets,
        "topic_routes": list(ROUTES),
        "config_changes": _changes(rng, packets),
        "quality_docs": _generate_quality_docs(rng),
        "latest_members": _members(rng, packets),
        "wire_records": _generate_wire_records(rng, packets),
        "archive_cells": cells,
        "cell_mutations": _generate_mutations(rng, cells),
        "cell_requests": _generate_requests(rng, cells),
        "inspections": _generate_inspections(rng, packets),
    }
    for table_name, rows in _make_overlapping_row_key_data().items():
        tables[table_name] += rows
    for table_name, rows in tables.items():
        rng.shuffle(rows)
        write_table(directory, table_name, rows)


def _make_sensor_ids(sector):
    return [
        f"{sector}-busy",
        f"{sector}-1",
        f"{sector}-2",
        "shared 传感器",
        f"{sector}-bare",
    ]


def _pick_usual_or_edge_case(rng, usual, *edge_cases, chance=0.06):
    return rng.choice(edge_cases) if rng.random() < chance else usual


def _generate_signal(rng):
    """Yield an infinite series around 10 with noise, spikes, level shifts, ramps and flatlines."""
    patterns = (
        ["calm"] * 5 + ["spike"] * 3 + ["shift", "shift", "ramp", "stuck", "wild"]
    )
    while True:
        pattern = rng.choice(patterns)
        anomaly_value = rng.choice([-30, -2, 0, 2, 4, 6, 14, 16, 18, 20, 22, 45])
        if pattern == "calm":
            yield from (10 + rng.randint(-6, 6) / 4 for _ in range(rng.randint(1, 14)))
        elif pattern == "spike":
            yield anomaly_value + rng.choice([0, 0.1, -0.7])
        elif pattern == "shift":
            yield from (
                anomaly_value + rng.randint(-4, 4) / 4
                for _ in range(rng.randint(2, 12))
            )
        elif pattern == "ramp":
            yield from (
                _pick_usual_or_edge_case(rng, -8 + 2.5 * step, 99)
                for step in range(rng.randint(6, 15))
            )
        elif pattern == "stuck":
            yield from [rng.choice([10.1, anomaly_value])] * rng.randint(15, 32)
        else:
            yield rng.choice([-0.0, 2.5e-4, 1.25e7, 161682407424.0])


def _packets(rng):
    packets = []
    for sector, topics in TOPICS.items():
        for sensor_no, sensor_id in enumerate(_make_sensor_ids(sector)):
            signal = _generate_signal(rng)
            start_times = [MIDNIGHT_MS - 6000, MIDNIGHT_MS + 6 * HOUR_MS - 3000]
            if sensor_no < 3:
                gap_ms = rng.choice([604_000, 605_000, HOUR_MS])
                start_times += [
                    MIDNIGHT_MS + 6 * HOUR_MS + gap_ms,
                    MIDNIGHT_MS + 2 * DAY_MS,
                ]
            for start_ms in start_times:
                location = f"{sector}{_pick_usual_or_edge_case(rng, 0, 1, chance=0.2)}#{sensor_no}"
                for second in range(8 if sensor_no else 25):
                    packet = _generate_packet(
                        rng, sector, start_ms + 1000 * second, signal
                    )
                    packet |= {
                        "sensor_id": sensor_id,
                        "topic": rng.choice(topics),
                        "location_id": _pick_usual_or_edge_case(
                            rng, location, None, location.upper(), "nowhere"
                        ),
                        "terminal_id": _pick_usual_or_edge_case(
                            rng, f"gw-{sector}-{sensor_no % 2}", None
                        ),
                        "sensor_no": _pick_usual_or_edge_case(
                            rng, str(sensor_no), None, ""
                        ),
                        "sensor_type": _pick_usual_or_edge_case(
                            rng, "strain" if sensor_no else "temperature", None
                        ),
                        "monitoring": _pick_usual_or_edge_case(
                            rng, "côté 主跨", None, "long " * 60
                        ),
                    }
                    packets.append(packet)
    for original in rng.sample(packets, 40):
        polled_ms = original["polled_ms"]
        for _ in range(rng.choice([1, 1, 2, 9])):
            polled_ms += rng.choice([0, 500, 400_000, 600_000, 600_001])
            packets.append(original | {"polled_ms": polled_ms})
    packets += [
        rng.choice(packets) | overrides
        for overrides in _make_invalid_packet_overrides() * 2
    ]
    packet_ids = rng.sample(range(10 * len(packets)), len(packets))
    return [
        packet | {"packet_id": packet_id}
        for packet, packet_id in zip(packets, packet_ids)
    ]


def _generate_packet(rng, sector, start_ms, signal):
    num_entries = _pick_usual_or_edge_case(
        rng, 10 if sector == "water" else 4, 1, 1, 2, 17, chance=0.2
    )
    clock_skew_ms = _pick_usual_or_edge_case(
        rng, 0, 2000, 6000, -9000, -599_000, -599_250, 601_000, -start_ms, chance=0.04
    )
    if sector == "bridge" and clock_skew_ms > 6000:
        clock_skew_ms = _pick_usual_or_edge_case(rng, 0, clock_skew_ms, chance=0.2)
    timestamps = [
        start_ms + clock_skew_ms + i * 1000 // num_entries for i in range(num_entries)
    ]
    timestamps = _pick_usual_or_edge_case(
        rng, timestamps, timestamps[::-1], [timestamps[0]] * num_entries
    )
    entries = [
        {
            "time_ms": time_ms,
            "alarm_level": _pick_usual_or_edge_case(rng, 0, 1, 3, 9, -1),
            "vals": [
                next(signal),
                *_pick_usual_or_edge_case(
                    rng, [], [0.1], [1.5, -2e-5, 7.0], chance=0.2
                ),
            ],
        }
        for time_ms in timestamps
    ]
    rtime = start_ms + _pick_usual_or_edge_case(
        rng, 1000, 10_000, 10_250, 75_000, chance=0.1
    )
    return {
        "rtime": rtime,
        "polled_ms": rtime + _pick_usual_or_edge_case(rng, 0, 1000, 250, chance=0.2),
        "data_type": _pick_usual_or_edge_case(
            rng, "PV", "S10M", "S10M", "RMS", "pv", "PV ", None, chance=0.12
        ),
        "entries": entries,
    }


def _make_invalid_packet_overrides():
    valid_entry = {"time_ms": MIDNIGHT_MS, "alarm_level": 0, "vals": [1.0]}
    invalid_values = [None, [], [1.0, None], [math.nan], [1.0, math.inf], [-math.inf]]
    invalid_entries = [None, valid_entry | {"alarm_level": None}]
    invalid_entries += [
        valid_entry | {"time_ms": time_ms} for time_ms in (None, -1, 10**13, LONG_MAX)
    ]
    invalid_entries += [valid_entry | {"vals": vals} for vals in invalid_values]
    return [
        {"topic": "t.unknown"},
        {"topic": "T.GAS", "sensor_id": None},
        {"sensor_id": None, "rtime": None},
        *[{"rtime": rtime} for rtime in (None, -1, 10**13, -LONG_MAX)],
        {"entries": None},
        {"entries": []},
        *[
            {"entries": entries}
            for invalid in invalid_entries
            for entries in ([invalid], [valid_entry, invalid, None])
        ],
    ]


def _numbers(rng, fields):
    """Return numeric JSON fields, with a few randomly dropped, nulled or given the wrong type."""
    retained_fields = {
        key: value for key, value in fields.items() if rng.random() > 0.01
    }
    return {
        key: _pick_usual_or_edge_case(rng, v, None, str(v), True, [v], chance=0.02)
        for key, v in retained_fields.items()
    }


def _bounds(rng, sector):
    if sector in ("bridge", "water", "legacy"):
        thresholds = _pick_usual_or_edge_case(
            rng, [20, 0, 16, 4, 11, 9], [14, 6, 20, 0, 11, 9], chance=0.25
        )
    else:
        thresholds = _pick_usual_or_edge_case(
            rng, [50, 20, 20, 14, 16, 11], [4, 9, 20, 14, 9, 0], chance=0.25
        )
    if sector == "drain" and rng.random() < 0.5:
        thresholds = [2, None, 6, 3, rng.choice([9.5, 6]), None]
    return _numbers(rng, dict(zip(BOUND_KEYS.values(), thresholds)))


def _generate_slots(rng, sector, start_key):
    intervals = rng.choice(
        [
            [(-DAY_MS, 2 * DAY_MS)],
            [(0, 6 * HOUR_MS), (6 * HOUR_MS, DAY_MS)],
            [
                (2000, 7 * HOUR_MS),
                (-1, DAY_MS),
                (HOUR_MS, 2 * HOUR_MS),
                (5, 5),
                (9, 3),
                (0, None),
                (7, 8),
            ],
            [
                (None, DAY_MS),
                (6 * HOUR_MS + 1500, DAY_MS - 2500),
                (-1, 6 * HOUR_MS - 1000),
            ],
        ]
    )
    slots = [
        _numbers(rng, {start_key: start, "endTime": end}) | _bounds(rng, sector)
        for start, end in intervals
    ]
    return _pick_usual_or_edge_case(rng, slots, [], "none", slots[0])


def _generate_node_body(rng, sector):
    burr_min, burr_max = rng.choice(
        {"water": [(-2, 2), (1, -1.5)], "legacy": [(-2, 2), (-1, 10.5), (1, 15)]}.get(
            sector, [(4, 16), (0, 20.5), (8.7, 11.4)]
        )
    )
    settings = _numbers(
        rng,
        {"burrMin": burr_min, "burrMax": _pick_usual_or_edge_case(rng, burr_max, None)},
    )
    settings |= _numbers(
        rng,
        {
            "sensorRangeMin": -8,
            "sensorRangeMax": _pick_usual_or_edge_case(rng, 45, None),
        },
    )
    settings |= _numbers(rng, {"zero": rng.choice([None, 0, 0.1, 2.25])}) | _bounds(
        rng, sector
    )
    if sector == "legacy":
        dynamic = rng.choice([True, False, False, None, "true"])
        return settings | {
            "dynamic": dynamic,
            "alarmConfigs": _generate_slots(rng, sector, "startTime"),
        }
    settings_key = {"gas": "gas_fixation", "bridge": "bridge_dynamic"}.get(
        sector, "sensorRangeValue"
    )
    body = {
        settings_key: _pick_usual_or_edge_case(rng, settings, {}, None, [settings]),
        "statics": _generate_slots(rng, sector, "staTime"),
    }
    return {key: value for key, value in body.items() if rng.random() > 0.1}


def _generate_status_list(rng, sector):
    statuses = ["3", "3", 3, 3, "2", 2, "1", "03", None, True, 2.5]
    status_entries = [
        {rng.choice(_make_sensor_ids(sector)): rng.choice(statuses)} for _ in range(4)
    ]
    return {
        "status": [
            *status_entries,
            _pick_usual_or_edge_case(rng, {"idle": "1"}, None, 7, chance=0.3),
        ]
    }


def _changes(rng, packets):
    changes = []
    for sector in TOPICS:
        nodes = [*_make_sensor_ids(sector)[:-1], "idle"]
        poll_times = [p["polled_ms"] for p in packets if p["topic"] in TOPICS[sector]]
        change_events = [(node, "ADDED", MIDNIGHT_MS - DAY_MS) for node in nodes]
        for changed_ms in (
            rng.sample(poll_times, 10) * 2 + [MIDNIGHT_MS + 9 * DAY_MS] * 2
        ):
            change_type = _pick_usual_or_edge_case(
                rng, "UPDATED", "REMOVED", "REMOVED", "added", chance=0.15
            )
            node_name = rng.choice([*nodes, nodes[0], "list", "list"])
            change_events.append((node_name, change_type, changed_ms))
        for node_name, change_type, changed_ms in change_events:
            body = _generate_status_list(rng, sector)
            if node_name != "list":
                body = _generate_node_body(rng, sector) | _pick_usual_or_edge_case(
                    rng, {}, body, chance=0.2
                )
            changes.append(
                {
                    "sector": sector,
                    "node_name": node_name,
                    "change_type": change_type,
                    "body_json": _pick_usual_or_edge_case(
                        rng, json.dumps(body), "{}", *MALFORMED_JSON, chance=0.1
                    ),
                    "changed_ms": changed_ms,
                }
            )
    rng.shuffle(changes)
    changes = [
        change | {"change_id": change_id} for change_id, change in enumerate(changes)
    ]
    # A JSON-encoded string does not count as an object, but an object may have duplicate sensor keys.
    status_bodies = [
        r'{"status": ["{\"gas-1\": \"1\"}"]}',
        '{"status": [{"idle": "1", "idle": "2"}]}',
    ]
    base_change = {
        "sector": "gas",
        "node_name": "list",
        "change_type": "ADDED",
        "changed_ms": MIDNIGHT_MS,
    }
    edge_cases = [
        base_change | {"change_id": 9000 + i, "body_json": body}
        for i, body in enumerate(status_bodies)
    ]
    return changes + rng.choices(changes, k=30) + edge_cases


def _generate_quality_docs(rng):
    def generate_rule(site):
        ranges = ["", "9~9", "1,2,3", "20,0", " -2.5 , 11 ", "1e1,20", "0,20\n", None]
        frequencies = ["", "0", "12.5", "10Hz", "1000", "1500", "0250", 250, None]
        return {
            "bridgeid": _pick_usual_or_edge_case(rng, f"bridge {site} 桥", None),
            "monitoringcode": rng.choice(["MC1", "MC2", None]),
            "equipmentname": rng.choice(['keeper\'s "walk"', "côté"]),
            "range": _pick_usual_or_edge_case(rng, "0,20", *ranges, chance=0.35),
            "frequency": _pick_usual_or_edge_case(
                rng, "250", *frequencies, chance=0.35
            ),
        }

    bodies = []
    for revision in range(3):
        locations = [
            (site, n)
            for site in (0, 1)
            for n in range(6)
            if rng.random() > revision / 3
        ]
        rules_by_location = {
            f"bridge{s}#{n}": _pick_usual_or_edge_case(
                rng, [generate_rule(s), generate_rule(9)], [], "x"
            )
            for s, n in locations
        }
        bodies.append(json.dumps(rules_by_location, ensure_ascii=bool(revision % 2)))
    bodies += [bodies[0][:-1], *MALFORMED_JSON]
    base_rule = {"bridgeid": '[{"a": "\\"}]', "range": "0,20"}
    malformed_rule_lists = [
        [base_rule, 7],
        [7, None, base_rule],
        json.dumps([base_rule]),
        [json.dumps(base_rule)],
        base_rule,
    ]
    bodies += [
        json.dumps({f"odd#{i}": rules for i, rules in enumerate(malformed_rule_lists)})
    ]
    bodies += ['{"twice#0": [{"range": "1,2", "range": "3,4"}]}']
    return [
        {"qdoc_id": qdoc_id, "body_json": body} for qdoc_id, body in enumerate(bodies)
    ]


def _members(rng, packets):
    member_texts = [
        "5_10.5",
        "5_9.5",
        "5",
        "_",
        "x_1",
        "7_null_NaN__-0.25_2.5E-4_1.",
        "1" * 19 + "_1E3",
    ]
    scores_by_member = {("gas", "idle", text): 5 for text in member_texts}
    for sector in ("gas", "water"):
        for i in range(1000):
            time_ms = MIDNIGHT_MS + rng.choice([-1, 1]) * (i // 2) * 250
            scores_by_member[sector, f"{sector}-1", f"{time_ms}_{i}.0"] = time_ms
    for packet in packets:
        if packet["sensor_id"] == "gas-busy":
            scores_by_member["gas", "gas-busy", f"{packet['polled_ms']}_10.0"] = (
                MIDNIGHT_MS + 9 * DAY_MS
            )
    return [
        {
            "sector": sector,
            "sensor_id": sensor_id,
            "member_text": text,
            "score_ms": score_ms,
        }
        for (sector, sensor_id, text), score_ms in scores_by_member.items()
    ]


def _generate_wire_records(rng, packets):
    records = []
    for record_id in range(80):
        packet = rng.choice(packets) | _generate_packet(
            rng, "gas", MIDNIGHT_MS, _generate_signal(rng)
        )
        extreme_entry = {
            "time_ms": -LONG_MAX,
            "alarm_level": -(2**31),
            "vals": [math.nan, -math.inf],
        }
        edge_case_entries = [[], [extreme_entry], [extreme_entry | {"vals": []}]]
        packet["entries"] = _pick_usual_or_edge_case(
            rng, packet["entries"], *edge_case_entries, chance=0.2
        )
        block_options = {
            "block_length": rng.choice([None, 1, 3]),
            "sized": rng.random() < 0.3,
        }
        payload = wire.encode_packet_record(packet, **block_options)
        corrupt_payloads = [
            None,
            b"",
            payload[:-1],
            payload[:20],
            payload + b"\0",
            b"\xff" * 12,
            b"{}",
        ]
        corrupt_payloads += [
            payload.replace("é".encode(), b"\xc3("),
            wire.encode_header(packet) + wire.whole(2**60),
        ]
        records.append(
            {
                "record_id": record_id,
                "sensor_id": packet["sensor_id"],
                "topic": _pick_usual_or_edge_case(rng, packet["topic"], "", "007"),
                "polled_ms": MIDNIGHT_MS + record_id,
                "payload": _pick_usual_or_edge_case(
                    rng, payload, *corrupt_payloads, chance=0.35
                ),
            }
        )
    return records + rng.choices(records, k=30) + list(_encode_packets(packets))


def _encode_packets(packets):
    """Yield a wire record for each encodable packet, varying the encoding across duplicates."""
    for packet in packets:
        samples = [entry or {"vals": None} for entry in packet["entries"] or []]
        values = [
            v for sample in samples for v in (*sample.values(), *(sample["vals"] or ()))
        ]
        if None not in (packet["rtime"], packet["entries"], *values):
            payload = wire.encode_packet_record(
                packet, block_length=packet["packet_id"] % 3 or None
            )
            yield packet | {"record_id": 1000 + packet["packet_id"], "payload": payload}


def _generate_cells(rng):
    key_parts = product(("00ab1f", "c0ffee"), ("B#1", "B#2"), range(20))
    row_keys = [
        f"{salt}:{location}:{LONG_MAX - time_ms}"
        for salt, location, time_ms in key_parts
    ]
    row_keys += [
        "",
        "probe",
        "试验:x",
        "\U0001f309",
        "Ａ",
        f"00AB1F:x:{LONG_MAX}",
        f"00ab1f::{LONG_MAX}",
    ]
    row_keys += [
        f"00ab1f:a:b\nc:{LONG_MAX}",
        f"00ab1f:x:{LONG_MAX + 1}",
        f"00ab1f:x:{LONG_MAX}\n",
    ]
    return [
        {
            "row_key": row_key,
            "col_family": family,
            "qualifier": qualifier,
            "version_ms": version_ms,
            "cell_value": rng.choice(["", "0", "1.5", "näher"]),
        }
        for row_key in row_keys
        for family, qualifier in [
            ("m", "vals"),
            ("m", "lvl"),
            ("info", "note"),
            ("info", "vals"),
        ]
        for version_ms in rng.sample(
            range(-1, 60), 50 if row_key == "probe" else rng.randint(0, 3)
        )
    ]


def _generate_mutations(rng, cells):
    mutations = []
    for mutation_id, cell in enumerate(rng.choices(rng.sample(cells, 80), k=200)):
        cell_with_nulls = {
            name: _pick_usual_or_edge_case(rng, value, None, chance=0.15)
            for name, value in cell.items()
        }
        mutations.append(
            cell_with_nulls
            | {
                "mutation_id": mutation_id,
                "kind": rng.choice(["PUT"] * 6 + ["DELETE", "DELETE", "put"]),
                "version_ms": cell["version_ms"] + rng.choice([-30, -1, 0, 0, 1]),
                "cell_value": _pick_usual_or_edge_case(
                    rng, f"put {mutation_id}", None, ""
                ),
            }
        )
    return mutations + rng.choices(mutations, k=20)


def _generate_requests(rng, cells):
    row_keys = sorted({cell["row_key"] for cell in cells}) + [
        "0",
        "00ab1f:B#2",
        "PROBE",
        "z",
        None,
    ]
    return [
        {
            "request_id": request_id,
            "kind": rng.choice(["GET", "GET", "GET", "SCAN", "get"]),
            "row_key": rng.choice(row_keys),
            "stop_key": rng.choice(row_keys),
            "col_family": rng.choice([None, "m", "info", "M"]),
            "qualifier": rng.choice([None, "vals", "note"]),
        }
        for request_id in range(150)
    ]


def _make_overlapping_row_key_data():
    """Build a resent bridge packet, plus cells, mutations and requests on its readings' row keys."""
    row_keys = [
        f"{hashlib.md5(b'kept').hexdigest()[:6]}:kept#0:{LONG_MAX - time_ms}"
        for time_ms in range(3)
    ]
    header = {
        "sensor_id": "kept",
        "topic": "t.deck",
        "location_id": "kept#0",
        "data_type": "PV",
    }
    header |= {"polled_ms": MIDNIGHT_MS, "rtime": MIDNIGHT_MS}
    cell = {
        "col_family": "m",
        "qualifier": "lvl",
        "version_ms": MIDNIGHT_MS,
        "cell_value": "old",
    }

    def make_packet(packet_id):
        entries = [
            {"time_ms": time_ms, "alarm_level": 0, "vals": [packet_id, 1e-5]}
            for time_ms in range(3)
        ]
        return header | {"packet_id": packet_id, "entries": entries}

    return {
        "packets": [make_packet(-2), make_packet(-1)],
        "quality_docs": [
            {"qdoc_id": -1, "body_json": '{"kept#0": [{"bridgeid": "kept"}]}'}
        ],
        "archive_cells": [
            cell | {"row_key": row_keys[0], "version_ms": version_ms}
            for version_ms in (5, MIDNIGHT_MS)
        ],
        "cell_mutations": [
            cell | {"mutation_id": -1, "kind": "PUT", "row_key": row_keys[1]},
            cell | {"mutation_id": -2, "kind": "DELETE", "row_key": row_keys[2]},
        ],
        "cell_requests": [
            {"request_id": -1, "kind": "GET", "row_key": row_keys[0]},
            {
                "request_id": -2,
                "kind": "SCAN",
                "row_key": row_keys[2],
                "stop_key": row_keys[0] + "0",
            },
        ],
    }


def _generate_inspections(rng, packets):
    return [
        {
            "inspection_id": inspection_id,
            "sensor_id": _pick_usual_or_edge_case(
                rng, rng.choice(packets)["sensor_id"], None, "unknown"
            ),
            "inspected_ms": MIDNIGHT_MS + rng.randint(0, 2),
            "faulty": rng.choice([True, False, None]),
        }
        for inspection_id in range(60)
    ]

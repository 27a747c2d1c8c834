"""Row-by-row reference implementations for results that depend on the order of an entire log."""

import math

from tests.brute_force.city import (
    DAY_MS,
    Record,
    arrival,
    get_burr_bounds,
    f32,
    group_by,
    is_within_bounds,
)
from tests.brute_force.reports import CELL, request_matches_cell


def archive_changes(city):
    def get_version_key(row):
        return *map(row.get, CELL), row.version_ms

    cells = {get_version_key(cell): cell for cell in city.table("archive_cells")}
    mutations = {row.mutation_id: row for row in city.table("cell_mutations")}
    deletes = []
    for mutation_id, mutation in sorted(mutations.items()):
        if mutation.kind == "DELETE" and mutation.row_key is not None:
            deletes.append(mutation)
            for cell in [
                cell for cell in cells.values() if delete_covers_cell(mutation, cell)
            ]:
                del cells[get_version_key(cell)]
                values = {"old_value": cell.cell_value, "new_value": None}
                yield cell.but(mutation_id=mutation_id, effect="removed", **values)
        elif mutation.kind == "PUT" and None not in mutation.values():
            if any(delete_covers_cell(delete, mutation) for delete in deletes):
                yield mutation.but(effect="masked", old_value=None, new_value=None)
                continue
            old, cells[get_version_key(mutation)] = (
                cells.get(get_version_key(mutation)),
                mutation,
            )
            values = {
                "old_value": old and old.cell_value,
                "new_value": mutation.cell_value,
            }
            yield mutation.but(effect="replaced" if old else "added", **values)


def delete_covers_cell(delete, cell):
    in_scope = delete.row_key == cell.row_key and request_matches_cell(delete, cell)
    return in_scope and cell.version_ms <= delete.version_ms


def resequence_packets(city, allowed_lateness_ms):
    in_log_order = sorted(city.sound, key=lambda packet: packet.packet_id)
    for packets in group_by(in_log_order, "sector", "sensor_id").values():
        buffered, released, max_polled_ms = [], [], -math.inf
        for packet in packets:
            max_polled_ms = max(max_polled_ms, packet.polled_ms)
            lateness_ms = max_polled_ms - packet.polled_ms
            packet = packet.but(
                behind_ms=lateness_ms,
                late=lateness_ms > allowed_lateness_ms,
                released_by=None,
            )
            if packet.late:
                yield packet.but(seq_no=None)
                continue
            buffered = sorted([*buffered, packet], key=arrival)
            while packet.polled_ms - buffered[0].polled_ms > allowed_lateness_ms:
                released.append(buffered.pop(0).but(released_by=packet.packet_id))
        yield from (
            packet.but(seq_no=seq_no)
            for seq_no, packet in enumerate(released + buffered, 1)
        )


def compute_handover_stages(city, cutoff_ms=None):
    packets = city.table("packets")
    cutoff_ms = (
        cutoff_ms or max(packet.polled_ms for packet in packets) // DAY_MS * DAY_MS
    )
    history = city.but(
        packets=[packet for packet in packets if packet.polled_ms < cutoff_ms]
    )
    for stage, snapshot in ("handover", history), ("final", city):
        yield from (
            Record(flag_good=None).but(**row, stage=stage) for row in carried(snapshot)
        )


def carried(city):
    bridge_alarms = [alarm for alarm in city.alarms if alarm.sector == "bridge"]
    for *_, latest in group_by(bridge_alarms, "sensor_id").values():
        yield latest.but(role="throttle", alarm_level=None, vals=None)
    state_builders = {"bridge": held, "water": remembered, "legacy": kept}
    inputs = [
        sample
        for sample in city.samples
        if sample.to_store and sample.sector in state_builders
    ]
    for (sector, _), signal in group_by(inputs, "sector", "sensor_id").items():
        yield from state_builders[sector](signal)


def held(signal):
    window = []
    for sample in signal:
        if window and sample.time_ms > window[0].time_ms + 2000:
            window = []
        elif window or (
            get_burr_bounds(sample)
            and not is_within_bounds(sample.v, get_burr_bounds(sample))
        ):
            window.append(sample.but(role="held"))
    return window


def remembered(signal):
    def is_in_range(sample):
        low = sample.settings.range_min
        high = sample.settings.range_max
        return None in (low, high) or low <= sample.v <= high

    return [
        x.but(role="remembered")
        for x in signal
        if get_burr_bounds(x) and is_in_range(x)
    ][-3:]


def kept(signal):
    last_accepted, is_good = signal[0], True
    for x in (x for x in signal if get_burr_bounds(x)):
        if is_within_bounds(x.v, get_burr_bounds(x)):
            last_accepted = x
        elif is_good := is_within_bounds(
            f32(x.v - last_accepted.v), get_burr_bounds(x)
        ):
            last_accepted = x
    return [last_accepted.but(role="kept", flag_good=is_good)]

"""Test approximate jobs for error bounds and for accuracy on data with known ground truth."""

import json
import math
import random
import statistics
from bisect import bisect_left, bisect_right
from itertools import product

import numpy as np
import pytest

from citygauge.plans import learning, traffic
from tests.brute_force.city import DAY_MS, CityDataset, group_by
from tests.brute_force.reports import to_datetime
from tests.town import HOUR_MS, MIDNIGHT_MS, ROUTES, write_table


def write_signals(data_dir, topic, signals):
    """Write one packet per ``(sensor_id, polled_ms, values)`` tuple, with samples 100 ms apart."""
    packets = [
        {
            "packet_id": packet_id,
            "sensor_id": sensor_id,
            "topic": topic,
            "polled_ms": polled_ms,
            "rtime": polled_ms,
            "data_type": "PV",
            "entries": [
                {"time_ms": polled_ms + 100 * i, "alarm_level": 0, "vals": [v]}
                for i, v in enumerate(values)
            ],
        }
        for packet_id, (sensor_id, polled_ms, values) in enumerate(signals)
    ]
    for name, rows in {
        "packets": packets,
        "topic_routes": ROUTES,
        "config_changes": [],
    }.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def assert_quantiles(row, values, quantiles, tolerance):
    values, n = sorted(values), len(values)
    for name, q in quantiles.items():
        ranks = range(
            bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
        )
        assert any(abs(rank - q * n) <= tolerance * n + 1 for rank in ranks)


def test_delay_quantiles_are_within_rank_error(spark, town):
    samples = [
        row.but(poll_day=to_datetime(row.polled_ms).date()) for row in town.samples
    ]
    groups = group_by(samples, "topic", "poll_day")
    rows = traffic.delivery_delay_quantiles(spark, town.folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        delays = [
            sample.polled_ms - sample.time_ms
            for sample in groups[row.topic, row.poll_day]
        ]
        assert (row.n_samples, row.min_ms, row.max_ms) == (
            len(delays),
            min(delays),
            max(delays),
        )
        assert_quantiles(row, delays, traffic.DELAY_QUANTILES, 0.001)


def test_hourly_sketches_roll_up_to_days(spark, tmp_path):
    ids_by_hour = {
        0: range(4000),
        1: range(2000, 7000),
        30: [*range(6500, 9000), 6500, 6500],
    }
    signals = [
        (f"s{n}", MIDNIGHT_MS + hour * HOUR_MS, [1.0])
        for hour, ids in ids_by_hour.items()
        for n in ids
    ]
    estimates_df = traffic.active_sensor_estimates(
        spark, write_signals(tmp_path, "t.gas", signals)
    )
    actual = {(row.grain, row.period_ms): row for row in estimates_df.collect()}
    expected = {
        ("hour", MIDNIGHT_MS): (4000, 4000),
        ("hour", MIDNIGHT_MS + HOUR_MS): (5000, 5000),
        ("hour", MIDNIGHT_MS + 30 * HOUR_MS): (2502, 2500),
        ("day", MIDNIGHT_MS): (9000, 7000),
        ("day", MIDNIGHT_MS + DAY_MS): (2502, 2500),
        ("all", 0): (11502, 9000),
    }
    assert actual.keys() == expected.keys()
    for period, (n_packets, n_sensors) in expected.items():
        assert actual[period].n_packets == n_packets
        assert actual[period].approx_sensors == pytest.approx(n_sensors, rel=0.05)


@pytest.fixture(scope="module")
def daily_cycles(spark, tmp_path_factory):
    """Write four days of data in four phases, with per-sensor offset, amplitude and rare spikes."""
    rng = random.Random(0)
    signals = []
    for sensor, hour in product(range(40), range(96)):
        wave = math.sin((hour + 6 * sensor) / 24 * math.tau) + rng.gauss(0, 0.2)
        value = 50 * sensor + (1 + sensor) * (wave + 3 * (rng.random() < 0.03))
        signals.append((str(sensor), MIDNIGHT_MS + hour * HOUR_MS, [value]))
    signals += [("constant", MIDNIGHT_MS + hour * HOUR_MS, [1.0]) for hour in range(96)]
    signals += [("brief", MIDNIGHT_MS + hour * HOUR_MS, [hour]) for hour in range(12)]
    return write_signals(tmp_path_factory.mktemp("cycles"), "t.heat", signals)


def test_clustering_recovers_known_phases(spark, daily_cycles):
    rows = learning.daily_profile_clusters(spark, daily_cycles).collect()
    assert len(rows) == 40
    assert len({(int(row.sensor_id) % 4, row.cluster_no) for row in rows}) == 4
    assert {row.cluster_no for row in rows} == {0, 1, 2, 3}
    for row in rows:
        centroid = np.mean(
            [other.profile for other in rows if other.cluster_no == row.cluster_no],
            axis=0,
        )
        assert row.distance == pytest.approx(math.dist(row.profile, centroid))
        assert (np.mean(row.profile), np.std(row.profile)) == pytest.approx(
            (0, 1), abs=1e-9
        )


def test_forecast_beats_hour_of_day_baseline_on_held_out_day(spark, daily_cycles):
    values = {
        (row.sensor_id, row.time_ms): row.v
        for row in CityDataset(daily_cycles).readings
    }
    rows = learning.hourly_value_forecast(spark, daily_cycles).collect()
    assert len(rows) == 40 * 24
    error = baseline_error = 0
    for row in rows:
        assert row.actual == values[row.sensor_id, row.hour_ms]
        baseline = statistics.fmean(
            values[row.sensor_id, row.hour_ms - d * DAY_MS] for d in (1, 2, 3)
        )
        error += abs(row.forecast - row.actual) / (1 + int(row.sensor_id))
        baseline_error += abs(baseline - row.actual) / (1 + int(row.sensor_id))
    assert error < baseline_error


def test_ml_jobs_return_no_rows_with_insufficient_history(spark, town):
    assert learning.daily_profile_clusters(spark, town.folder).isEmpty()
    assert learning.hourly_value_forecast(spark, town.folder).isEmpty()


def test_classifier_detects_faults_without_label_leakage(spark, tmp_path):
    rng = random.Random(0)
    stuck, drifting = faults = (1, 2)

    def generate_value(kind, day):
        return (
            5.0 if kind == stuck else rng.gauss(5 * day if kind == drifting else 0, 1)
        )

    signals = [
        (
            str(n),
            MIDNIGHT_MS + day * DAY_MS,
            [generate_value(n % 5, day) for _ in range(12)],
        )
        for n, day in product(range(200), range(4))
    ]
    data_dir = write_signals(tmp_path, "t.gas", signals)

    def train_and_score(labels):
        inspections = [
            {
                "inspection_id": n,
                "sensor_id": str(n),
                "inspected_ms": 0,
                "faulty": faulty,
            }
            for n, faulty in labels.items()
        ]
        write_table(data_dir, "inspections", inspections)
        rows = learning.sensor_fault_classifier(spark, data_dir).collect()
        return {int(row.sensor_id): row for row in rows}

    true_labels = {n: n % 5 in faults for n in range(180)}
    original = train_and_score(true_labels)
    held_out = [n for n in true_labels if original[n].split == "test"]
    assert [original[n].split for n in range(180, 200)] == ["unlabelled"] * 20
    assert len(held_out) > 20 and all(
        (original[n].fault_score > 0.5) == true_labels[n] for n in held_out
    )

    flipped = train_and_score(true_labels | {n: not true_labels[n] for n in held_out})
    assert all(original[n].fault_score == flipped[n].fault_score for n in original)
    assert (
        len(
            {
                row.fault_score
                for row in train_and_score(dict.fromkeys(true_labels, False)).values()
            }
        )
        == 1
    )

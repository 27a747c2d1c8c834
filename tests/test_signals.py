"""Tests that constant (stuck) sensors are detected however their aggregation is partitioned."""

import json
import random
from itertools import combinations

import pytest

from citygauge.plans.signals import (
    LOCATIONS_PER_GROUP,
    bridge_sensor_correlation,
    strain_temperature_fit,
)
from tests.town import MIDNIGHT_MS, ROUTES, write_table


def write_bridge_readings(data_dir, series):
    """Write input tables with one reading per second and return their directory.

    Each item of `series` is a ``(bridge, location, sensor_type, values)`` tuple.
    """
    header = {
        "topic": "t.deck",
        "polled_ms": MIDNIGHT_MS,
        "rtime": MIDNIGHT_MS,
        "data_type": "PV",
    }
    packets = [
        {
            **header,
            "packet_id": packet_id,
            "sensor_id": location,
            "location_id": location,
            "sensor_type": sensor_type,
            "entries": [
                {"time_ms": MIDNIGHT_MS + 1000 * second, "alarm_level": 0, "vals": [v]}
                for second, v in enumerate(values)
            ],
        }
        for packet_id, (_, location, sensor_type, values) in enumerate(series)
    ]
    rules = {location: [{"bridgeid": bridge}] for bridge, location, *_ in series}
    write_table(data_dir, "packets", packets)
    write_table(data_dir, "topic_routes", ROUTES)
    write_table(
        data_dir, "quality_docs", [{"qdoc_id": 1, "body_json": json.dumps(rules)}]
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def half_stuck(tmp_path_factory):
    """Write readings for 200 bridges, each with a temperature sensor and a strain sensor.

    The sensor type in the bridge's ID reports a constant value.
    """
    rng, series = random.Random(0), []
    for index, stuck_type in enumerate(["temperature", "strain"] * 100):
        n_seconds, constant = rng.randint(40, 400), rng.uniform(1, 30)
        for sensor_type in "temperature", "strain":
            values = [
                constant if sensor_type == stuck_type else rng.random()
                for _ in range(n_seconds)
            ]
            series.append(
                (f"{stuck_type} {index}", f"{index}#{sensor_type}", sensor_type, values)
            )
    return write_bridge_readings(tmp_path_factory.mktemp("stuck"), series)


def test_regression_skips_constant_temperature(uncoalesced, half_stuck):
    fits = strain_temperature_fit(uncoalesced, half_stuck).collect()
    assert [(fit.bridge_id.split()[0], fit.r_squared) for fit in fits] == [
        ("strain", None)
    ] * 100


def test_correlation_with_constant_series_is_null(uncoalesced, half_stuck):
    pairs = bridge_sensor_correlation(uncoalesced, half_stuck).collect()
    assert [pair.correlation for pair in pairs] == [None] * 200


def test_correlation_covers_all_pairs_when_bridge_is_split_across_tasks(
    uncoalesced, tmp_path
):
    signs = {f"{i:03d}": (-1) ** i for i in range(LOCATIONS_PER_GROUP + 60)}
    series = [
        ("long", location, "strain", [sign * v for v in range(10)])
        for location, sign in signs.items()
    ]
    pairs = bridge_sensor_correlation(
        uncoalesced, write_bridge_readings(tmp_path, series)
    ).collect()
    actual = [
        (p.location_a, p.location_b, p.n_seconds, round(p.correlation, 9))
        for p in pairs
    ]
    assert sorted(actual) == [
        (a, b, 10, signs[a] * signs[b]) for a, b in combinations(signs, 2)
    ]

"""Test column functions with known values and round trips."""

import numpy as np
import pyarrow as pa

from citygauge.functions import strict_json
from citygauge.functions.clock import (
    DAY_MS,
    floor_to,
    to_utc_date,
    format_utc_timestamp,
)
from citygauge.functions.members import (
    member_text,
    parse_member_time,
    parse_member_values,
)
from citygauge.operators.configuration import ConfigurationHistory
from citygauge.schemas import INPUT_TABLES
from tests.brute_force.city import float_text


def test_time_functions_use_utc(spark):
    times_df = spark.createDataFrame([(1528072822950,), (-1,)], "ms bigint")
    result_df = times_df.select(
        format_utc_timestamp("ms"),
        to_utc_date("ms").cast("string"),
        floor_to("ms", DAY_MS),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("2018-06-04 00:40:22:950", "2018-06-04", 1528070400000),
        ("1969-12-31 23:59:59:999", "1969-12-31", -DAY_MS),
    ]


def test_member_text_uses_shortest_float_format_and_round_trips(spark):
    random_bits = np.random.default_rng(0).integers(
        0x00800000, 0x7F800000, 3000, np.uint32
    )
    edge_cases = [
        0,
        12,
        0.25,
        2.5e-4,
        1.25e7,
        0.001,
        0.00099999994,
        9999999,
        1e7,
        3.4028235e38,
    ]
    magnitudes = np.concatenate(
        [random_bits.view(np.float32), 2.0 ** np.arange(-126, 128), edge_cases]
    )
    values = np.concatenate([magnitudes, -magnitudes]).astype(np.float32)
    texts_df = spark.createDataFrame(pa.table({"x": values})).select(
        member_text("5", "array(x)")
    )
    rows = (
        texts_df.toDF("text")
        .select("text", parse_member_time("text"), parse_member_values("text"))
        .collect()
    )
    assert [tuple(row) for row in rows] == [
        (f"5_{float_text(x)}", 5, [float(x)]) for x in values
    ]


def test_only_complete_standard_json_objects_are_valid(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    # Synthetic inputs, each invalid for a different reason.
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": {"b": tru}}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        '{"a"',
    ]
    texts_df = spark.createDataFrame(
        [(text,) for text in valid + invalid], "text string"
    )
    rows = texts_df.select("text", strict_json.is_valid_object("text")).collect()
    assert dict(rows) == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_settings_preserve_precision_and_leave_missing_keys_null(spark):
    body = '{"burrMax":1.1499977111816406,"burrMin":-1.1499977111816406,"dynamic":true}'
    change = (1, "legacy", "s", "ADDED", body, 0)
    changes_df = spark.createDataFrame([change], INPUT_TABLES["config_changes"])
    settings = ConfigurationHistory.from_changes(changes_df).current().first().settings
    assert (settings.burr_max, settings.is_dynamic) == (1.1499977111816406, True)
    assert settings.zero_value is None

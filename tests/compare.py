"""Helpers for comparing a job's output with the expected rows."""

import math

import pyarrow as pa


def assert_same_rows(actual, expected):
    """Assert that rows match, ignoring order, extra `expected` columns and rounding in doubles."""
    table = actual if isinstance(actual, pa.Table) else actual.toArrow()
    double_cols = [
        field.name for field in table.schema if pa.types.is_float64(field.type)
    ]
    exact_cols = [name for name in table.column_names if name not in double_cols]

    def sort_rows(rows):
        keyed = [
            (
                repr([_normalize_value(row[n]) for n in exact_cols]),
                [row[n] for n in double_cols],
            )
            for row in rows
        ]
        return sorted(keyed, key=lambda pair: pair[0])

    actual_rows = sort_rows(table.to_pylist())
    expected_rows = sort_rows(expected)
    actual_keys = [key for key, _ in actual_rows]
    expected_keys = [key for key, _ in expected_rows]
    if actual_keys != expected_keys:
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)} expected, of {exact_cols}\n"
            f"unexpected: {sorted({*actual_keys} - {*expected_keys})[:3]}\n"
            f"missing:    {sorted({*expected_keys} - {*actual_keys})[:3]}"
        )
    for (key, actual_values), (_, expected_values) in zip(actual_rows, expected_rows):
        assert all(
            map(_close, actual_values, expected_values)
        ), f"{key}: {actual_values} != {expected_values}"


def _normalize_value(value):
    if isinstance(value, list):
        return [_normalize_value(element) for element in value]
    return value + 0.0 if isinstance(value, float) else value


def _close(a, b):
    return a is b if None in (a, b) else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

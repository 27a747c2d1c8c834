"""Epoch-millisecond arithmetic. All results are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_to(ms: str, unit_ms: int) -> Column:
    """Round `ms` down to a multiple of `unit_ms`."""
    return F.expr(f"({ms}) - pmod({ms}, {unit_ms})")


def time_of_day_bucket(ms: str, bucket_ms: int) -> Column:
    """Return the zero-based time-of-day bucket of `ms`, for buckets of width `bucket_ms`."""
    return F.expr(f"int(pmod({ms}, {DAY_MS}) div {bucket_ms})")


def to_utc_date(ms: str) -> Column:
    """Convert `ms` to a UTC date."""
    return F.expr(
        f"date_from_unix_date(int((({ms}) - pmod({ms}, {DAY_MS})) div {DAY_MS}))"
    )


def format_utc_timestamp(ms: str) -> Column:
    """Format `ms` as ``yyyy-MM-dd HH:mm:ss:SSS``."""

    def format_field(unit_ms: int, period_ms: int, width: int) -> Column:
        return F.expr(
            f"lpad(string(pmod({ms}, {period_ms}) div {unit_ms}), {width}, '0')"
        )

    time_of_day = F.concat_ws(
        ":",
        format_field(HOUR_MS, DAY_MS, 2),
        format_field(MINUTE_MS, HOUR_MS, 2),
        format_field(SECOND_MS, MINUTE_MS, 2),
        format_field(1, SECOND_MS, 3),
    )
    return F.concat(to_utc_date(ms).cast("string"), F.lit(" "), time_of_day)

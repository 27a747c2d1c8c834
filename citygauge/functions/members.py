"""Format and parse members of the latest-samples store: a timestamp and values joined by ``_``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Find the shortest string that round-trips to the float v. A cast is enough in the plain-notation
# range. Before Java 19, it emits extra digits for some values in scientific notation and wrong
# digits for some large ones, so outside that range we search for the first candidate that parses
# back to v. Floats are twice as dense below a power of two as above it, so the second `aim` value
# is the midpoint of that asymmetric rounding interval.
_CANDIDATE_FORMATS = """flatten(transform(sequence(1, 8), digits ->
    transform(array(double(v), v * (1 + pow(2, -26))), aim ->
        regexp_replace(format_string(concat('%.', digits, 'E'), aim), 'E[+]?(-?)0*', 'E$1'))))"""
_IS_PREFERRED_FORMAT = (
    "try_cast(text AS float) = v AND (abs(v) > 1 OR length(text) < length(string(v)))"
)
_IN_PLAIN_NOTATION_RANGE = "{v} = 0 OR (abs({v}) >= 1e-3 AND abs({v}) < 1e7)"
_FLOAT_TEXT = f"""if(
    {_IN_PLAIN_NOTATION_RANGE.format(v="v")},
    string(v),
    coalesce(get(filter({_CANDIDATE_FORMATS}, text -> {_IS_PREFERRED_FORMAT}), 0), string(v)))"""


def member_text(time_ms: str, vals: str) -> Column:
    """Format a sample as a store member, such as ``1741562520000_11.5_2.5E-4``."""
    return build_member_text(time_ms, format_member_suffix(vals))


def format_member_suffix(vals: str) -> Column:
    """Format the values part of `member_text`. Members with equal timestamps sort by this suffix."""
    # Fast path: SQL lambdas are interpreted, and most samples have a single plain-notation value
    # that can be cast directly.
    first_value = f"get({vals}, 0)"
    joined_values = f"concat_ws('_', transform({vals}, v -> {_FLOAT_TEXT}))"
    is_simple = (
        f"size({vals}) = 1 AND ({_IN_PLAIN_NOTATION_RANGE.format(v=first_value)})"
    )
    return F.expr(f"if({is_simple}, string({first_value}), {joined_values})")


def build_member_text(time_ms: str, suffix: Column) -> Column:
    """Join a timestamp and a `format_member_suffix` result, which is empty if there are no values."""
    return F.concat_ws("_", F.expr(f"string({time_ms})"), F.nullif(suffix, F.lit("")))


def format_values(vals: str) -> Column:
    """Format a sample's values for the archive, such as ``11.5,2.5E-4``."""
    return F.expr(f"concat_ws(',', transform({vals}, v -> {_FLOAT_TEXT}))")


def parse_member_time(text: str) -> Column:
    """Parse a member's timestamp, returning null unless the first field is 1 to 18 digits."""
    return F.regexp_extract(text, r"^([0-9]{1,18})(_|\z)", 1).try_cast("bigint")


def parse_member_values(text: str) -> Column:
    """Parse a member's values. Fields that are not decimal numbers become null elements."""
    fields = F.split(text, "_")
    return F.transform(
        F.slice(fields, 2, F.size(fields)),
        lambda field: F.when(
            field.rlike(r"^-?[0-9]+(\.[0-9]+)?(E[-+]?[0-9]+)?\z"), field.cast("float")
        ),
    )

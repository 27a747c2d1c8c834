"""Strict parsing of hand-edited JSON. Malformed documents and wrongly typed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING_PATTERN = rf'("{_STRING_BODY_PATTERN}"\s*:)|("){_STRING_BODY_PATTERN}(")'


def parse_strict(text: Column | str, schema: str) -> Column:
    """Call ``from_json`` with its non-standard syntax extensions disabled."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_valid_object(text: str) -> Column:
    """Check that `text` is exactly one well-formed JSON object. The result is never null.

    Spark's parsers stop after the first value and ignore trailing content. To detect it, the text
    is wrapped in an array followed by a sentinel holding its checksum. The sentinel parses as the
    second element only if there is no trailing content.
    """
    wrapped = F.expr(
        f"""concat('[', {text}, ',{{"__seal__":', xxhash64({text}), '}}]')"""
    )
    parsed = parse_strict(wrapped, "array<struct<__seal__ bigint>>")
    expected = F.expr(f"array(struct(bigint(NULL)), struct(xxhash64({text})))")
    return parsed.eqNullSafe(expected)


def may_have_key(text: str, key: str) -> Column:
    """Check, without parsing, whether `text` may contain the alphabetic `key`, literal or escaped.

    False positives are possible, but false negatives are not.
    """
    return F.col(text).contains(key) | F.col(text).contains("\\u")


def blank_string_values(document: Column | str) -> Column:
    """Empty every string value in a well-formed document, preserving its structure and keys.

    When parsed as a string, an object or array is indistinguishable from a string containing the
    same JSON. Blanking removes that ambiguity. Variants would also distinguish them, but a single
    duplicate key makes variant parsing reject the whole document.
    """
    return F.regexp_replace(document, _KEY_OR_STRING_PATTERN, "$1$2$3")


def filter_json_objects(elements: Column, blanked_elements: Column) -> Column:
    """Keep the elements that are JSON objects, given the same array after `blank_string_values`."""
    objects = F.zip_with(
        elements,
        blanked_elements,
        lambda json, blanked: F.when(blanked.startswith("{"), json),
    )
    return F.array_compact(objects)


def variant_to_string(variant: Column) -> Column:
    """Return a variant's value if it is a string, otherwise null."""
    return _cast_to_string_if_type(variant, "^STRING$")


def variant_to_code(variant: Column) -> Column:
    """Cast a string or integer variant to a string, so ``3`` and ``"3"`` yield the same code."""
    return _cast_to_string_if_type(variant, r"^(STRING|BIGINT|DECIMAL\(\d+,0\))$")


def _cast_to_string_if_type(variant: Column, type_pattern: str) -> Column:
    return F.when(
        F.schema_of_variant(variant).rlike(type_pattern), variant.cast("string")
    )

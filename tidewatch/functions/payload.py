"""Column expressions that parse, classify and type raw JSON payloads.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eleven keys an event payload is expected to carry, in the order the
# senders write them.
EXPECTED_KEYS = (
    "event_id", "event_ts", "service", "level", "status_code", "latency_ms",
    "endpoint", "region", "trace_id", "dependency", "message",
)

# Reasons a delivery cannot be landed, in the order they are tested.
REJECT_REASONS = ("null_payload", "empty", "invalid_json", "duplicate_key", "not_object")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_JSON_BLANKS = " \t\n\r"


def _wrapped(text: Column) -> tuple[Column, Column]:
    """The text as the only element of an array and as the value of a key.

    JSON parsers stop after the first complete value, so text that follows it
    would go unnoticed.  Whatever could follow a value in one wrapper breaks
    the other, hence text that parses in both is exactly one value.
    """
    return F.concat(F.lit("["), text, F.lit("]")), F.concat(F.lit('{"v":'), text, F.lit("}"))


def parse_payload(text: Column | str) -> Column:
    """Parse JSON text into a variant; NULL unless the text is one strict JSON
    value without a key repeated within an object.

    Text without a `]` can't end the array around it early, so one parse tells
    that it is the array's only element.  Other text must parse in both wrappers.
    """
    text = _col(text)
    listed, keyed = _wrapped(text)
    whole = F.when(~text.contains("]") | F.try_parse_json(keyed).isNotNull(), listed)
    values = F.try_variant_get(F.try_parse_json(whole), "$", "array<variant>")
    # Both uses of `values` are always evaluated, so Spark computes them once.
    return F.get(values, F.when(F.array_size(values) == 1, F.lit(0)))


def is_landable(parsed: Column | str, text: Column | str) -> Column:
    """True when a payload parsed and its top level is an object, which its text then shows by its first character."""
    return _col(parsed).isNotNull() & F.ltrim(_col(text), F.lit(_JSON_BLANKS)).startswith("{")


def _is_json_with_repeats(text: Column) -> Column:
    """True for one JSON value, whether or not an object in it repeats a key."""
    strict = {"allowSingleQuotes": "false"}
    listed, keyed = _wrapped(text)
    return (F.from_json(listed, "array<string>", strict).isNotNull()
            & F.from_json(keyed, "v string", strict)["v"].isNotNull())


def reject_reason(text: Column | str) -> Column:
    """The first reason a payload text cannot be landed, or NULL if it can."""
    text = _col(text)
    parsed = parse_payload(text)
    return (
        F.when(text.isNull(), F.lit("null_payload"))
        .when(F.trim(text, F.lit(_JSON_BLANKS)) == "", F.lit("empty"))
        .when(is_landable(parsed, text), F.lit(None).cast("string"))
        .when(parsed.isNotNull(), F.lit("not_object"))
        .when(_is_json_with_repeats(text), F.lit("duplicate_key"))
        .otherwise(F.lit("invalid_json"))
    )


def field_variant(payload: Column | str, key: str) -> Column:
    """The raw variant value stored under an exact (case-sensitive) key."""
    return F.try_variant_get(_col(payload), f"$.{key}", "variant")


def field_text(payload: Column | str, key: str) -> Column:
    """A payload value as text: strings as sent, JSON null or absent as NULL."""
    return F.try_variant_get(_col(payload), f"$.{key}", "string")


def has_key(payload: Column | str, key: str) -> Column:
    """True when the object carries the key, even with a JSON null value."""
    return field_variant(payload, key).isNotNull()


def is_json_null(payload: Column | str, key: str) -> Column:
    return F.is_variant_null(field_variant(payload, key))


def is_json_string(payload: Column | str, key: str) -> Column:
    return F.schema_of_variant(field_variant(payload, key)) == "STRING"


def whole_number_exact(text: Column) -> Column:
    """Text holding a number, as decimal(38,0) rounded half away from zero."""
    return text.try_cast("decimal(38,0)")


def whole_number(text: Column) -> Column:
    """Text holding a number, rounded half away from zero, as a long.

    Numbers sent as JSON numbers and as quoted text type alike; junk,
    booleans and out-of-range values become NULL.
    """
    return whole_number_exact(text).try_cast("long")


def has_fraction(text: Column) -> Column:
    """True when a numeric value carries a nonzero fractional part."""
    number = text.try_cast("double")
    return number.isNotNull() & F.when(text.rlike("[eE]"), number != F.floor(number)).otherwise(text.rlike(r"\.\d*[1-9]"))


# An ISO-8601 time of day followed by an explicit zone designator.
_ZONED = r"\d{2}:\d{2}(:\d{2}(\.\d*)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)\s*$"
# The shape of an ISO-8601 date, optionally with a time of day and a zone.
_ISO_SHAPE = r"^\s*\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d+)?)?)?)?\s*([Zz]|[+-]\d{2}(:?\d{2})?)?\s*$"


def iso_timestamp_utc(text: Column) -> Column:
    """ISO-8601 text to a zone-less UTC timestamp.

    An explicit offset is converted to UTC; text without one is taken as UTC
    already.  The result does not depend on the session time zone.  Text that
    does not parse gives NULL.
    """
    zoned = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"),
        text.try_cast("timestamp").try_cast("timestamp_ntz"),
    )
    return (F.when(~text.rlike(_ISO_SHAPE), F.lit(None).cast("timestamp_ntz"))
            .when(text.rlike(_ZONED), zoned)
            .otherwise(text.try_cast("timestamp_ntz")))


def event_time(payload: Column | str, key: str = "event_ts") -> Column:
    """An ISO-8601 time sent as a JSON string, as UTC; anything else (numbers too) is NULL."""
    return F.when(is_json_string(payload, key), iso_timestamp_utc(field_text(payload, key)))

"""Strict JSON parsing on top of `from_json`, and type conversion of JSON values.

Strict means RFC 8259 plus unquoted NaN, Infinity and -Infinity. On its own `from_json` is more
lenient: it ignores content after the first value and accepts a few more spellings of infinity.
It also normalizes numbers, so `1.50` and `1.5` would become the same id.

Before parsing, every string is therefore tagged with a leading apostrophe, and every number is
converted to a string tagged with `#`. This preserves each token's text and type, and never makes
malformed JSON valid.

As the RFC allows, nesting is limited to 1,000 levels and keys to 50,000 characters.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Patterns for a string token after its opening quote, and for a number token.
_STRING_REST = r'[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BARE_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+|NaN|-?Infinity"

# Anchor each match to the end of the previous one, so no match can start inside a string.
_NEXT_STRING = rf'\G([^"]*+")({_STRING_REST})'
_NEXT_NUMBER = rf'\G((?:[^"\dNI-]++|"{_STRING_REST})*+)({_BARE_NUMBER})(?!\s*+:)'
_TAGGED_TOKEN = rf""""#([^"]*+)"|(")'({_STRING_REST})"""

_JSON_TYPES = {"'": "string", "#": "number", "{": "object", "[": "array"}

_INTEGER = r"\A-?[0-9]++\z"
_NUMBER = r"\A(?:-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|NaN|-?Infinity)\z"
_UTC_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
_ISO_TIMESTAMP = (
    rf"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+(?:Z\z|{_UTC_OFFSET})"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how often `body` references it.

    Spark does not eliminate common subexpressions inside a `when` branch.
    """
    return transform(array(value), body)[0]


def _parse_single_value(
    text: Column, value_type: str, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return the tagged value in a one-element array, or null unless `text` is exactly one value.

    The text is parsed as the first element of an array whose second element is a sentinel. Input
    cannot forge the sentinel because its key is untagged, and it is in second position only if
    exactly one value precedes it.
    """
    tagged = regexp_replace(text, _NEXT_STRING, "$1'$2")
    tagged = regexp_replace(tagged, _NEXT_NUMBER, '$1"#$2"')
    with_sentinel = concat(lit("["), tagged, lit(',{"seal":0}]'))

    def strip_sentinel(values: Column) -> Column:
        return when(
            (size(values) == 2) & is_sentinel(get(values, 1)), F.slice(values, 1, 1)
        )

    return let(
        from_json(with_sentinel, f"array<{value_type}>", _STRICT_JSON_OPTIONS),
        strip_sentinel,
    )


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one strict JSON value. The result is never null."""
    return _parse_single_value(
        text, "string", lambda last: last == '{"seal":0}'
    ).isNotNull()


def object_members(text: Column) -> Column:
    """Return the top-level members of a strict JSON object, or null if `text` is anything else.

    Member order and duplicate keys are preserved. Read the result with the functions below.
    """
    objects = _parse_single_value(
        text, "map<string,string>", lambda last: last["seal"] == "0"
    )
    return map_entries(objects[0])


def has_member(members: Column, key: str) -> Column:
    """Return whether the key is present, even if its value is null."""
    return array_contains(members["key"], f"'{key}")


def member_text(members: Column, key: str) -> Column:
    """Return the key's last value: strings decoded, null as null, and other types as JSON text."""

    def strip_tags(value: Column) -> Column:
        is_tagged_scalar = left(value, lit(1)).isin("'", "#")
        untagged_json = regexp_replace(value, _TAGGED_TOKEN, "$1$2$3")
        return when(is_tagged_scalar, substr(value, lit(2))).otherwise(untagged_json)

    return let(_get_tagged_value(members, key), strip_tags)


def member_number(members: Column, key: str) -> Column:
    """Return the text of the key's last value if it is an unquoted number, otherwise null."""
    value = _get_tagged_value(members, key)
    return let(
        value, lambda tagged: when(tagged.startswith("#"), substr(tagged, lit(2)))
    )


def _get_tagged_value(members: Column, key: str) -> Column:
    matches = F.filter(members, lambda member: member["key"] == f"'{key}")
    return try_element_at(matches, lit(-1))["value"]


def deduplicate_members(members: Column) -> Column:
    """Return the last occurrence of each key, sorted by key."""

    def add_index(member: Column, index: Column) -> Column:
        return struct(
            member["key"].alias("key"), index.alias("place"), member.alias("member")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~get(sorted_entries, index + 1)["key"].eqNullSafe(
                entry["key"]
            ),
        )

    return let(sort_array(transform(members, add_index)), keep_last_per_key)["member"]


def member_types(members: Column) -> Column:
    """Return an array of (key, value) structs with each member's key and JSON type name."""

    def to_type_entry(member: Column) -> Column:
        json_type = when(member["value"].isNull(), "null")
        for prefix, type_name in _JSON_TYPES.items():
            json_type = json_type.when(member["value"].startswith(prefix), type_name)
        key = substr(member["key"], lit(2))
        return struct(key.alias("key"), json_type.otherwise("boolean").alias("value"))

    return transform(members, to_type_entry)


def try_parse_as(text: Column, data_type: DataType) -> Column:
    """Parse a JSON value's text as `data_type`, or return null if its format is invalid.

    Integers are digits with an optional minus sign. Timestamps are ISO-8601 with seconds and an
    offset, and are truncated to microseconds.
    """
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DoubleType):
        return when(text.rlike(_NUMBER), text.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        # Apply the offset separately, because a cast rejects offsets beyond 18 hours.
        wall_clock = regexp_replace(text, _UTC_OFFSET, "Z").try_cast(data_type)
        offset = regexp_extract(text, _UTC_OFFSET, 0).try_cast(
            "interval hour to minute"
        )
        return when(
            text.rlike(_ISO_TIMESTAMP), coalesce(wall_clock - offset, wall_clock)
        )
    raise TypeError(f"JSON values cannot be read as {data_type.simpleString()}")

"""Parse message envelopes into typed, validated rows, for both batch and streaming DataFrames.

Parsing is the only step that reads every byte of the feed, so it has two paths with identical
results. On the fast path, a single regex validates payloads in the terminals' standard layout and
extracts their fields. All other payloads fall back to the strict JSON parser, which is several
times slower.

The larger expressions are cached because building them takes thousands of JVM calls.
"""

import string
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    is_valid_utf8,
    lit,
    octet_length,
    regexp_replace,
    split,
    struct,
    substring,
    when,
)

from curbside.functions.json_text import (
    has_member,
    is_json,
    deduplicate_members,
    let,
    member_number,
    member_text,
    member_types,
    object_members,
    try_parse_as,
)
from curbside.functions.numbers import finite_or_null
from curbside.schemas import (
    DOUBLE,
    ENROUTE,
    INT,
    LONG,
    PAYLOAD,
    REQUIRED_FIELDS,
    STOP_STATUSES,
    STRING,
    TIME,
)

# Rejection reasons. The first one that applies is reported.
BAD_ENCODING = "bad_encoding"
NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
MISSING = "missing:"
BAD_TYPE = "bad_type"
UNPARSABLE = (BAD_ENCODING, NOT_JSON, NOT_OBJECT)

# The standard layout is the nine payload fields in schema order, with no whitespace or escapes.
# No pattern matches a comma or its own trailing delimiter, so a mismatch fails in linear time.
# Java matches an explicit character list faster than multiple ranges.
_FAST_PATH_PATTERNS = {
    STRING: f"[{string.ascii_letters}{string.digits}-]*",
    INT: r"(?!0\d)\d+",
    LONG: r"(?!0\d)\d{1,18}",
    DOUBLE: r"-?(?!0\d)\d+(?:\.\d+)?",
    TIME: r"[1-9]\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:[+-]0\d:\d\d|Z)",
}
_QUOTED_TYPES = (STRING, TIME)

# Nearly every message in the feed ends with this sequence followed by two more bytes.
_ENROUTE_TAIL = f',"ride_status":"{ENROUTE}","passenger_count":'.encode()


def parse_and_validate(
    messages: DataFrame,
    fields: Sequence[str] = REQUIRED_FIELDS,
    only: Column | None = None,
) -> DataFrame:
    """Add the typed payload `fields` and a rejection `reason`, which is null for valid messages.

    A message is valid if `data` is UTF-8 text containing one strict JSON object with all required
    keys, and `passenger_count` is null or a 64-bit integer. A field is null if it is missing, null
    or cannot be parsed as its type. No rows are dropped and malformed payloads never raise.

    If `only` is given, rows that do not match it pass through unparsed, with the new columns null.
    """
    temp_cols, result = _build_validation_columns(tuple(fields))
    df = messages
    if only is not None:
        df = df.withColumn("_wanted", only)
        temp_cols = {
            name: when(col("_wanted"), expr) for name, expr in temp_cols.items()
        }
    for name, expr in temp_cols.items():
        df = df.withColumn(name, expr)
    return df.select(*messages.columns, result)


def valid_messages(
    messages: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Return valid messages of any status with typed `fields`, including redeliveries."""
    return parse_and_validate(messages, fields).filter("reason IS NULL").drop("reason")


def valid_stops(messages: DataFrame) -> DataFrame:
    """Return valid pickups and dropoffs with typed required fields, including redeliveries.

    Stops are a small fraction of the feed, so definite non-stops are filtered out before parsing.
    """
    return valid_messages(messages.filter(_may_be_stop())).filter(is_stop())


def distinct_stops(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated valid stops with `message_id`, `publish_time` and `columns`. Batch only."""
    return (
        valid_stops(messages).select("message_id", "publish_time", *columns).distinct()
    )


def stops_and_rejects(messages: DataFrame, mark_others: str | None = None) -> DataFrame:
    """Validate every payload as in `parse_and_validate`, keeping only stops and rejected messages.

    If `mark_others` is given, valid non-stops are kept with null fields and flagged in that column.
    """
    needs_parsing = col("data").isNull() | ~_payload_text().rlike(
        _build_layout_regex(ride_status=ENROUTE)
    )
    is_stop_or_reject = col("reason").isNotNull() | is_stop()
    if mark_others is None:
        return parse_and_validate(messages.filter(needs_parsing)).filter(
            is_stop_or_reject
        )
    flagged = parse_and_validate(messages, only=needs_parsing).withColumn(
        mark_others, ~is_stop_or_reject.eqNullSafe(True)
    )
    masked_fields = {
        name: when(~col(mark_others), col(name)) for name in REQUIRED_FIELDS
    }
    return flagged.withColumns(masked_fields)


def is_stop() -> Column:
    """Return whether `ride_status` exactly matches the pickup or dropoff status."""
    return col("ride_status").isin(*STOP_STATUSES)


def is_object() -> Column:
    """Return whether `parse_and_validate` found a strict JSON object, even one with missing fields."""
    return col("reason").isNull() | ~col("reason").isin(*UNPARSABLE)


def payload_bytes() -> Column:
    """Return the length of `data` in bytes, or 0 if it is null."""
    return coalesce(octet_length("data"), lit(0)).cast("long")


@cache
def standard_payload_shape() -> Column:
    """Return the shape of a payload in the standard layout; see `nonstandard_payload_shape`."""
    return array(
        *(
            struct(
                lit(field.name).alias("field"),
                lit("string" if field.dataType in _QUOTED_TYPES else "number").alias(
                    "json_type"
                ),
            )
            for field in sorted(PAYLOAD, key=lambda field: field.name)
        )
    )


@cache
def nonstandard_payload_shape() -> Column:
    """Return a sorted array of (field, json_type): each top-level key and its last value's type.

    It is empty if the payload is not a strict JSON object, and null if it has the standard layout.
    """
    return (
        when(_payload_text().rlike(_build_layout_regex()), None)
        .otherwise(
            coalesce(deduplicate_members(member_types(_payload_members())), array())
        )
        .cast("array<struct<field:string, json_type:string>>")
    )


@cache
def extract_numeric_field(field: str) -> Column:
    """Extract a top-level field from a valid payload, or null if not a finite, unquoted number."""
    text = _payload_text()
    value = member_number(_payload_members(), field)
    if field in PAYLOAD.names and PAYLOAD[field].dataType not in _QUOTED_TYPES:
        value = when(
            text.rlike(_build_layout_regex()), _extract_standard_values([field])
        ).otherwise(value)
    return finite_or_null(value.try_cast(DOUBLE))


def _payload_text() -> Column:
    return col("data").cast("string")


def _build_layout_regex(capture_fields: Sequence[str] = (), **literals: str) -> str:
    """Build the standard layout regex, with groups for `capture_fields` and fixed values from `literals`."""
    members = []
    for field in PAYLOAD:
        pattern = literals.get(field.name, _FAST_PATH_PATTERNS[field.dataType])
        pattern = f"({pattern})" if field.name in capture_fields else pattern
        pattern = f'"{pattern}"' if field.dataType in _QUOTED_TYPES else pattern
        members.append(f'"{field.name}":{pattern}')
    return r"\A\{" + ",".join(members) + r"\}\z"


def _extract_standard_values(fields: Sequence[str]) -> Column:
    """Extract `fields` as comma-separated values. Nonstandard payloads are never shortened."""
    group_order = sorted(fields, key=PAYLOAD.names.index)
    replacement = ",".join(f"${group_order.index(name) + 1}" for name in fields)
    return regexp_replace(_payload_text(), _build_layout_regex(fields), replacement)


@cache
def _may_be_stop() -> Column:
    """Build a prefilter on the raw bytes that never rejects a valid stop.

    A payload with the enroute suffix is either enroute or invalid, because duplicate keys resolve
    to the last value. A stop must contain its status literally, unless it uses Unicode escapes.
    """
    text = _payload_text()
    tail = substring("data", -len(_ENROUTE_TAIL) - 2, len(_ENROUTE_TAIL))
    may_have_stop_status = text.contains("\\u")
    for status in STOP_STATUSES:
        may_have_stop_status = text.contains(status) | may_have_stop_status
    return (tail != lit(_ENROUTE_TAIL)) & may_have_stop_status


@cache
def _payload_members() -> Column:
    return when(is_valid_utf8(_payload_text()), object_members(_payload_text()))


@cache
def _parse_failure_reason() -> Column:
    return (
        when(~is_valid_utf8(_payload_text()), BAD_ENCODING)
        .when(~_payload_text().startswith("{") & is_json(_payload_text()), NOT_OBJECT)
        .otherwise(NOT_JSON)
    )


def _parse_strict(members: Column, fields: Sequence[str]) -> Column:
    reason = when(members.isNull(), _parse_failure_reason())
    for name in REQUIRED_FIELDS:
        reason = reason.when(~has_member(members, name), MISSING + name)
    is_invalid_count = let(
        member_text(members, "passenger_count"),
        lambda count: count.isNotNull() & try_parse_as(count, LONG).isNull(),
    )

    def parse_field(name: str) -> Column:
        data_type = PAYLOAD[name].dataType
        return let(
            member_text(members, name), lambda text: try_parse_as(text, data_type)
        ).alias(name)

    return struct(
        *map(parse_field, fields),
        reason.when(is_invalid_count, BAD_TYPE).alias("reason"),
    )


@cache
def _build_validation_columns(
    fields: tuple[str, ...],
) -> tuple[dict[str, Column], Column]:
    """Build the ordered temporary columns and the output generator for `parse_and_validate`."""
    is_standard = col("_usual")
    values = col("_values")
    strict_result = col("_strict")
    temp_cols = {
        "_joined": _extract_standard_values(fields),
        "_usual": coalesce(octet_length("_joined") < octet_length("data"), lit(False)),
        "_values": when(is_standard, split("_joined", ",")),
        "_strict": when(
            ~is_standard,
            let(_payload_members(), lambda members: _parse_strict(members, fields)),
        ),
    }
    typed_cols = [
        when(is_standard, values[index].try_cast(PAYLOAD[name].dataType))
        .otherwise(strict_result[name])
        .alias(name)
        for index, name in enumerate(fields)
    ]
    # The generator blocks predicate pushdown. With a plain projection, the parser expression would
    # be inlined into every filter on these columns.
    return temp_cols, inline(
        array(struct(*typed_cols, strict_result["reason"].alias("reason")))
    )

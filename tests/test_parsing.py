"""Test payload validation and type conversion. All payloads, including malformed ones, are synthetic."""

import json
import math
import random
import re
from datetime import UTC, datetime

import pytest
import regex
from pyspark.sql.functions import coalesce

from curbside.operators.parsing import (
    extract_numeric_field,
    parse_and_validate,
    stops_and_rejects,
    nonstandard_payload_shape,
    standard_payload_shape,
    valid_stops,
)
from curbside.operators.warnings import describe_error
from curbside.schemas import ENVELOPE, PAYLOAD, REQUIRED_FIELDS, STOP_STATUSES
from tests.builders import ABSENT, at, make_df, make_message, make_payload


def payload_with_raw_field(field: str, raw_json: str) -> bytes:
    """Return the default payload with one field set to raw JSON text."""
    return make_payload(**{field: "@"}).replace(b'"@"', raw_json.encode())


VALIDATION_CASES = {
    "usual": (make_payload(), None),
    "white space around": (b" \r\n\t" + make_payload() + b"\n", None),
    "all null": (make_payload(**dict.fromkeys(REQUIRED_FIELDS)), None),
    "bare NaN elsewhere": (payload_with_raw_field("latitude", "NaN"), None),
    "bare -Infinity elsewhere": (payload_with_raw_field("latitude", "-Infinity"), None),
    "INF inside a string": (make_payload(note="+INF +Infinity"), None),
    "quoted count": (make_payload(passenger_count="-007"), None),
    "largest count": (make_payload(passenger_count=2**63 - 1), None),
    "escaped key": (make_payload().replace(b"ride_id", rb"ride\u005fid"), None),
    "repeated key mends": (
        payload_with_raw_field("passenger_count", '2.5,"passenger_count":2'),
        None,
    ),
    "long text with many escapes": (make_payload(note='INF\\"' * 200_000), None),
    "long number": (payload_with_raw_field("latitude", "0." + "1" * 300_000), None),
    "deep nesting": (payload_with_raw_field("note", "[" * 990 + "]" * 990), None),
    "nesting beyond the limit": (
        payload_with_raw_field("note", "[" * 100_000 + "]" * 100_000),
        "not_json",
    ),
    "not UTF-8": (make_payload(ride_id="é").decode().encode("latin-1"), "bad_encoding"),
    "encoded surrogate": (
        make_payload().replace(b"ride-1", b"\xed\xa0\x80"),
        "bad_encoding",
    ),
    "null": (None, "not_json"),
    "empty": (b"", "not_json"),
    "blank": (b"  ", "not_json"),
    "plain text": (b"gateway timeout", "not_json"),
    "cut off": (make_payload()[:-1], "not_json"),
    "text behind": (make_payload() + b" end", "not_json"),
    "two objects": (make_payload() + make_payload(), "not_json"),
    "two objects and a comma": (make_payload() + b"," + make_payload(), "not_json"),
    "closes an array": (make_payload() + b',{"seal":1}]', "not_json"),
    "forged seal": (make_payload() + b',{"seal":0}]', "not_json"),
    "number as a key": (payload_with_raw_field("note", "{1 :2}"), "not_json"),
    "trailing comma": (make_payload()[:-1] + b",}", "not_json"),
    "single quotes": (make_payload().replace(b'"', b"'"), "not_json"),
    "leading zero": (payload_with_raw_field("point_idx", "01"), "not_json"),
    "comment": (payload_with_raw_field("point_idx", "1 /* one */"), "not_json"),
    "line break in a string": (payload_with_raw_field("ride_id", '"a\nb"'), "not_json"),
    "unknown escape": (payload_with_raw_field("ride_id", r'"a\qb"'), "not_json"),
    "-INF": (payload_with_raw_field("latitude", "-INF"), "not_json"),
    "+Infinity": (payload_with_raw_field("latitude", "+Infinity"), "not_json"),
    "byte order mark": (b"\xef\xbb\xbf" + make_payload(), "not_json"),
    "number": (b"4711", "not_object"),
    "JSON null": (b"null", "not_object"),
    "empty string": (b'""', "not_object"),
    "array": (b"[" + make_payload() + b"]", "not_object"),
    "no members": (b"{}", "missing:ride_id"),
    "other case": (make_payload().replace(b"ride_id", b"RIDE_ID"), "missing:ride_id"),
    "nested": (b'{"ride":' + make_payload() + b"}", "missing:ride_id"),
    "two missing": (
        make_payload(timestamp=ABSENT, passenger_count=ABSENT),
        "missing:timestamp",
    ),
    "missing before bad": (
        make_payload(ride_status=ABSENT, passenger_count=2.5),
        "missing:ride_status",
    ),
    "whole fraction": (make_payload(passenger_count=2.0), "bad_type"),
    "exponent": (payload_with_raw_field("passenger_count", "1e1"), "bad_type"),
    "boolean": (make_payload(passenger_count=True), "bad_type"),
    "NaN count": (payload_with_raw_field("passenger_count", "NaN"), "bad_type"),
    "too large": (make_payload(passenger_count=2**63), "bad_type"),
    "padded count": (make_payload(passenger_count=" 2"), "bad_type"),
    "count and line break": (make_payload(passenger_count="2\n"), "bad_type"),
    "plus sign": (make_payload(passenger_count="+2"), "bad_type"),
    "empty count": (make_payload(passenger_count=""), "bad_type"),
}

FIELD_PARSING_CASES = [
    ("ride_id", '" Ab "', " Ab "),
    ("ride_id", r'"\u00fc\ud83d\ude95"', "ü🚕"),
    ("ride_id", '"a,b"', "a,b"),
    ("ride_id", '""', ""),
    ("ride_id", '"null"', "null"),
    ("ride_id", "10158330", "10158330"),
    *(
        ("ride_id", text, text)
        for text in ("1.50", "1.5", "-0", "1e2", "0." + "3" * 40, "NaN")
    ),
    ("ride_id", '"NaN"', "NaN"),
    ("ride_id", r'"\"NaN\""', '"NaN"'),
    ("ride_id", '"#1"', "#1"),
    ("ride_id", '"\'a"', "'a"),
    ("ride_id", r"""{"a":[1.50,"#2\"","'"]}""", r"""{"a":[1.50,"#2\"","'"]}"""),
    ("ride_id", "true", "true"),
    ("ride_id", '["a",1]', '["a",1]'),
    ("ride_id", '"first","ride_id":null', None),
    ("point_idx", '"7"', 7),
    ("point_idx", "2.5", None),
    ("point_idx", "2147483648", None),
    ("latitude", '"40.5"', 40.5),
    ("latitude", "4e1", 40.0),
    ("latitude", "-Infinity", -math.inf),
    ("latitude", '"1d"', None),
    ("latitude", "true", None),
    ("timestamp", '"2024-03-10T03:00:00-04:00"', datetime(2024, 3, 10, 7, tzinfo=UTC)),
    ("timestamp", '"2024-03-09T00:00:00.1234569999Z"', at(micros=123456)),
    ("timestamp", '"2024-03-09T05:45:00+05:45"', at()),
    ("timestamp", '"2024-03-09T23:00:00+23:00"', at()),
    ("timestamp", '"2024-03-09T00:00:00+24:00"', None),
    ("timestamp", '"2024-03-09T00:00:00"', None),
    ("timestamp", '"2024-03-09 00:00:00Z"', None),
    ("timestamp", '"2023-02-29T00:00:00Z"', None),
    ("timestamp", '"2024-03-09T24:00:00Z"', None),
    ("timestamp", '"2024-03-09T23:59:60Z"', None),
    ("timestamp", '"0000-01-01T00:00:00Z"', None),
    ("timestamp", "1709900000", None),
]


def make_envelopes(spark, payloads):
    rows = [
        make_message(f"{index:06d}", at(), data) for index, data in enumerate(payloads)
    ]
    # Repartition so the optimizer cannot evaluate the expressions itself and bypass codegen.
    return make_df(spark, rows, ENVELOPE).repartition(4)


def collect_in_order(df, *columns):
    return df.orderBy("message_id").select(*columns).toArrow().to_pylist()


@pytest.fixture(scope="module")
def reasons(spark):
    validated_df = parse_and_validate(
        make_envelopes(spark, [data for data, _ in VALIDATION_CASES.values()])
    )
    return {
        case: row["reason"]
        for case, row in zip(VALIDATION_CASES, collect_in_order(validated_df, "reason"))
    }


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_rejection_reason(reasons, case):
    assert reasons[case] == VALIDATION_CASES[case][1]


@pytest.fixture(scope="module")
def readings(spark):
    messages_df = make_envelopes(
        spark,
        [payload_with_raw_field(field, text) for field, text, _ in FIELD_PARSING_CASES],
    )
    rows = collect_in_order(
        parse_and_validate(messages_df, PAYLOAD.names), *PAYLOAD.names
    )
    return {
        (field, text): row[field]
        for (field, text, _), row in zip(FIELD_PARSING_CASES, rows)
    }


@pytest.mark.parametrize(("field", "text", "expected"), FIELD_PARSING_CASES)
def test_parses_field_value(readings, field, text, expected):
    assert readings[field, text] == expected


def test_numeric_extraction_accepts_only_finite_unquoted_numbers(spark):
    raw_values = [
        "1.5",
        "-2",
        "1e2",
        '"1.5"',
        "NaN",
        "1e999",
        "null",
        "true",
        "[1]",
        '"x","tip":3',
    ]
    for field in ("meter_reading", "tip"):
        messages_df = make_envelopes(
            spark, [payload_with_raw_field(field, text) for text in raw_values]
        )
        numbers = [
            row["n"]
            for row in collect_in_order(
                messages_df, extract_numeric_field(field).alias("n")
            )
        ]
        assert numbers == [1.5, -2, 100] + [None] * 6 + [3 if field == "tip" else None]


def generate_mutated_payloads(count: int) -> list[bytes]:
    """Generate payloads with a few random insertions, replacements or deletions."""
    rng = random.Random(11)
    seed_payloads = [
        make_payload(),
        make_payload(ride_status="enroute"),
        make_payload(
            ride_status="dropoff",
            extra={"a": [1, "b\\", None], "ride_status": "enroute"},
        ),
        b'{"ride_id":"","timestamp":null,"ride_status":"\\u0070ickup","passenger_count":"3"}',
        b'{"ride_status":"pickup","ride_id":"a","timestamp":0,'
        + b'"ride_status":"enroute","passenger_count":1}',
        b'[1, {"a": "b"}]',
        b'"text"',
        b"-1.5e3",
    ]
    fragments = [
        bytes([byte]) for byte in b"{}[]\",:\\ \n\t\x00\x0c\x7f\xc3'/+-.019eEZ"
    ]
    fragments += [
        b"",
        b"null",
        b"true",
        b"NaN",
        b"Infinity",
        b"INF",
        b'\\"',
        b"\\u0041",
        b"\xc3\xa9",
    ]
    fragments += [
        b',"ride_status":"dropoff"',
        b'"passenger_count":null,',
        b"},{",
        b'":"',
    ]
    payloads = []
    for _ in range(count):
        data = rng.choice(seed_payloads)
        for _ in range(rng.choice([1, 1, 2, 3])):
            start = rng.randrange(len(data) + 1)
            data = (
                data[:start]
                + rng.choice(fragments)
                + data[start + rng.choice([0, 0, 1, 1, 5]) :]
            )
        payloads.append(data)
    return payloads


def validate_in_python(data: bytes) -> tuple[str | None, dict]:
    """Return the rejection reason (None if valid) and parsed fields, using Python's JSON parser."""
    try:
        parsed = json.loads(data.decode())
    except UnicodeDecodeError:
        return "bad_encoding", {}
    except ValueError:
        return "not_json", {}
    if not isinstance(parsed, dict):
        return "not_object", {}
    for name in REQUIRED_FIELDS:
        if name not in parsed:
            return f"missing:{name}", parsed
    count = parsed["passenger_count"]
    is_integer = type(count) in (int, str) and re.fullmatch("-?[0-9]+", str(count))
    fits_int64 = is_integer and -(2**63) <= int(count) < 2**63
    return (None if count is None or fits_int64 else "bad_type"), parsed


def parse_timestamp_in_python(text) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)"
    try:
        return datetime.fromisoformat(text) if re.fullmatch(pattern, text) else None
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def fuzzed(spark):
    payloads = generate_mutated_payloads(30_000)
    return make_envelopes(spark, payloads), payloads


def test_parsing_matches_python_parser(fuzzed):
    messages_df, payloads = fuzzed
    rows = collect_in_order(parse_and_validate(messages_df), "reason", *REQUIRED_FIELDS)
    assert sum(row["reason"] is None for row in rows) > 2000
    for data, row in zip(payloads, rows, strict=True):
        reason, fields = validate_in_python(data)
        assert row["reason"] == reason, data
        if reason is None:
            count = fields["passenger_count"]
            assert row["passenger_count"] == (
                None if count is None else int(count)
            ), data
            assert row["timestamp"] == parse_timestamp_in_python(
                fields["timestamp"]
            ), data
            for name in ("ride_id", "ride_status"):
                assert (
                    not isinstance(fields[name], str) or row[name] == fields[name]
                ), data


def test_fast_paths_keep_all_stops_and_rejects(fuzzed):
    messages_df, payloads = fuzzed
    validation_results = [(data, *validate_in_python(data)) for data in payloads]
    valid_payloads = [
        (data, fields) for data, reason, fields in validation_results if not reason
    ]
    stops = [
        data
        for data, fields in valid_payloads
        if fields["ride_status"] in STOP_STATUSES
    ]
    rejects = [data for data, reason, _ in validation_results if reason]
    assert [
        row["data"] for row in collect_in_order(valid_stops(messages_df), "data")
    ] == stops
    assert sorted(
        row["data"] for row in collect_in_order(stops_and_rejects(messages_df), "data")
    ) == sorted(stops + rejects)


def test_payload_shapes_match_python_parser(fuzzed):
    messages_df, payloads = fuzzed
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    rows = collect_in_order(
        messages_df,
        coalesce(nonstandard_payload_shape(), standard_payload_shape()).alias("shape"),
    )
    for data, row in zip(payloads, rows, strict=True):
        _, fields = validate_in_python(data)
        expected = sorted(
            (key, json_types.get(type(value), "number"))
            for key, value in fields.items()
        )
        assert [
            (entry["field"], entry["json_type"]) for entry in row["shape"]
        ] == expected, data


STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
SCALAR_PATTERN = rf"{STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null|NaN|-?Infinity"
TOKEN_PATTERN = regex.compile(rf"{SCALAR_PATTERN}|[][{{}}:,]")
JSON_GRAMMAR = regex.compile(
    rf"(_(?:{SCALAR_PATTERN}|\[(?:_|(?1)(?:,(?1))*)\]|\{{(?:_|(_{STRING_PATTERN}_:(?1))(?:,(?2))*)\}})_)".replace(
        "_", r"[ \t\n\r]*"
    )
)


def expected_error_range(text: str) -> range:
    """Return the offsets from the last token of the longest valid JSON prefix through the end of that prefix."""
    prefix_length = 0
    while prefix_length < len(text) and JSON_GRAMMAR.fullmatch(
        text[: prefix_length + 1], partial=True
    ):
        prefix_length += 1
    token_start = 0
    for offset in range(prefix_length):
        continues_token = TOKEN_PATTERN.fullmatch(
            text[token_start : offset + 1], partial=True
        )
        if not continues_token and text[offset] not in " \t\n\r":
            token_start = offset
    return range(token_start, prefix_length + 1)


def test_warning_reports_syntax_error_position():
    malformed_payloads = [
        data
        for data in generate_mutated_payloads(600)
        if validate_in_python(data)[0] == "not_json"
    ]
    malformed_payloads += [
        b"",
        b" \n",
        b"[1,]",
        b"tru",
        b"-",
        b'{"\xc3\xa9":\n1.',
        b"\xef\xbb\xbf1",
    ]
    for data in malformed_payloads:
        text = data.decode()
        error_details = describe_error("not_json", data)
        assert error_details["error_offset"] in expected_error_range(text), data
        lines = text[: error_details["error_offset"]].split("\n")
        assert (error_details["error_line"], error_details["error_column"]) == (
            len(lines),
            len(lines[-1]) + 1,
        )


@pytest.mark.parametrize(
    "case", [case for case, (_, reason) in VALIDATION_CASES.items() if reason]
)
def test_every_validation_error_has_description(case):
    data, reason = VALIDATION_CASES[case]
    error_details = describe_error(reason, data)
    assert reason.partition(":")[2] in error_details["error"] != ""
    assert ("error_offset" in error_details) == (reason == "not_json")

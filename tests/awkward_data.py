"""Generators for a small, fully synthetic dataset with many edge cases.

Values are sampled from short lists, so ties, exact duplicates, nulls and boundary timestamps are
common. One hot ride id accounts for a third of the rows, and every table spans several files.
"""

import math
import random
from datetime import timedelta
from pathlib import Path

from pyspark.sql.types import TimestampNTZType

from curbside.schemas import DOUBLE, LONG, STRING, columns
from curbside.sources.datasets import DATASET_SCHEMAS
from tests.builders import ABSENT, add_parquet_file, at, make_message, make_payload

SCHEMAS = DATASET_SCHEMAS | {
    "events": columns(
        ts=TimestampNTZType(), user_id=LONG, event_type=STRING, value=DOUBLE
    )
}

_NUM_FILES = 3
_STATUSES = ["pickup"] * 4 + ["dropoff"] * 4 + ["enroute", "PICKUP", "", None]
_PASSENGER_COUNTS = [1, 1, 2, 2, 3, 6, 7, 0, -1, 255, None, 2**40]
_INVALID_PAYLOADS = [
    None,
    b"",
    b"no json",
    b"[]",
    b"{}",
    b"\xff\xfe",
    make_payload()[:-1],
    make_payload() + b"x",
    make_payload(timestamp=ABSENT),
    b" [" + make_payload(ride_id="flood", passenger_count=9) + b"]",
    make_payload(passenger_count=ABSENT),
    make_payload(passenger_count=2.5),
    make_payload(ride_status="enroute", passenger_count=True),
]


def write_edge_case_tables(folder: Path, seed: int = 7) -> Path:
    """Write all input tables into `folder`."""
    rng = random.Random(seed)
    tables = {
        "ride_messages": generate_edge_case_messages(rng),
        "test_messages": generate_edge_case_messages(rng),
        "ride_points": _random_points(rng),
        "filtered_records": _with_duplicates(rng, [_record(rng) for _ in range(500)]),
        "status_counts": _with_duplicates(
            rng, [_random_stored_row(rng) for _ in range(110)]
        ),
        "passenger_counts": _with_duplicates(
            rng, [_random_stored_row(rng) for _ in range(110)]
        ),
        "events": [_random_event(rng) for _ in range(200)],
        "ride_deliveries": _deliveries(rng),
    }
    for name, rows in tables.items():
        for file_index in range(_NUM_FILES):
            add_parquet_file(
                folder / f"{name}.parquet", rows[file_index::_NUM_FILES], SCHEMAS[name]
            )
    return folder


def write_empty_tables(folder: Path) -> Path:
    """Write all input tables into `folder`, without any rows."""
    for name, schema in SCHEMAS.items():
        add_parquet_file(folder / f"{name}.parquet", [], schema)
    return folder


def generate_edge_case_messages(rng: random.Random, count: int = 700) -> list[dict]:
    """Generate messages spanning thirty hours in random order, including redeliveries."""
    messages = []
    for index in range(count):
        publish_time = _random_timestamp(rng)
        if rng.random() < 0.08:
            payload = rng.choice(_INVALID_PAYLOADS)
        elif messages and rng.random() < 0.1:
            payload = rng.choice(messages)["data"]
        else:
            payload = _random_valid_payload(rng, publish_time)
        # Vary the id length so that lexicographic and numeric order differ.
        messages.append(make_message(str(index * 37), publish_time, payload))
    return _with_duplicates(rng, messages)


def _deliveries(rng: random.Random) -> list[dict]:
    """Generate a delivery log in which some redeliveries differ from the original in time and payload."""
    messages = generate_edge_case_messages(rng) + generate_edge_case_messages(rng, 60)
    return [
        row
        | {
            "delivery_id": delivery_id,
            "delivery_time": row["publish_time"] + timedelta(minutes=lag_minutes),
        }
        for delivery_id, row in enumerate(messages)
        for lag_minutes in rng.choices([0, 0, 0, 0, 0, 0, 5, 50, 60, 500, -1])
    ]


def _random_valid_payload(rng: random.Random, publish_time) -> bytes:
    lag_seconds = rng.choice([0, 0, 0.5, 10, 20, 21, 60, 3600, -3600])
    event_time = publish_time - timedelta(seconds=lag_seconds)
    edge_case_timestamps = [
        None,
        "unknown",
        "1969-12-31T23:59:59.5Z",
        "2024-02-30T00:00:00Z",
    ]
    return make_payload(
        ride_id=_random_ride_id(rng),
        timestamp=rng.choice([event_time.isoformat()] * 20 + edge_case_timestamps),
        meter_reading=rng.choice(
            [1.25, 20.5, 7, -3.0, "4.5", None, math.nan, ABSENT, True]
        ),
        ride_status=rng.choice(_STATUSES),
        passenger_count=rng.choice([*_PASSENGER_COUNTS, "4"]),
        note=rng.choice(
            [ABSENT] * 8 + ["text", ["pickup"], {"ride_status": "dropoff"}]
        ),
    )


def _random_points(rng: random.Random) -> list[dict]:
    points = []
    for ride_index in range(150):
        ride_id = rng.choice(["flood", f"ride-{ride_index}", f"ride-{ride_index}"])
        event_time = _random_timestamp(rng)
        passenger_count = rng.choice(_PASSENGER_COUNTS)
        latitude = 40.7 + rng.randrange(12) / 1000
        longitude = -74 + rng.randrange(12) / 1000
        num_steps = rng.choice([1, 2, 5, 5, 70])
        for point_index in range(num_steps + 1):
            status = (
                "pickup"
                if point_index == 0
                else "dropoff" if point_index == num_steps else "enroute"
            )
            meter_reading = point_index * 0.5
            values = (
                ride_id,
                point_index,
                latitude,
                longitude,
                event_time,
                meter_reading,
                0.5,
                status,
                passenger_count,
            )
            points.append(
                _maybe_corrupt(rng, dict(zip(SCHEMAS["ride_points"].names, values)))
            )
            event_time += timedelta(
                seconds=rng.choice([60] * 8 + [0, 0.5, -60, 6 * 3600])
            )
            latitude += rng.choice([0, 0.001, -0.001, 0.001, 0.06])
    return _with_duplicates(rng, [point for point in points if rng.random() < 0.98])


def _maybe_corrupt(rng: random.Random, point: dict) -> dict:
    corruptions = [{name: None} for name in point] + [
        {"ride_id": ""},
        {"point_idx": -3},
        {"point_idx": 2**31 - 1},
        {"latitude": 0.0, "longitude": -0.0},
        {"latitude": -90.0, "longitude": 180.0},
        {"latitude": math.nan},
        {"longitude": 1e300},
        {"meter_reading": math.inf},
        {"meter_reading": math.nan},
        {"meter_reading": 99.0},
        {"meter_increment": math.nan},
        {"ride_status": "pickup"},
        {"passenger_count": 5},
    ]
    return point | rng.choice(corruptions) if rng.random() < 0.1 else point


def _record(rng: random.Random) -> dict:
    processing_time = _random_timestamp(rng, first_hour=-100)
    lag_seconds = rng.choice(
        [0, 0, 1, 1, -1, 60, 200, 6 * 3600, 6 * 3600 + 1, 2 * 10**9]
    )
    return {
        "ride_id": rng.choice(
            [_random_ride_id(rng, rides=12), "0" * 8 + "-0000" * 3 + "-" + "a" * 12]
        ),
        "timestamp": rng.choice(
            [processing_time - timedelta(seconds=lag_seconds)] * 15 + [None]
        ),
        "ride_status": rng.choice(["pickup", "dropoff"] * 10 + ["Pickup"]),
        "passenger_count": rng.choice(_PASSENGER_COUNTS),
        "processed": processing_time.replace(microsecond=0),
    }


def _random_stored_row(rng: random.Random) -> dict:
    window_start = _random_timestamp(rng, first_hour=-100)
    return {
        "ride_status": rng.choice(["pickup", "dropoff"] * 5 + ["other"]),
        "count": rng.randrange(3),
        "sum_passengers": rng.randrange(-1, 9),
        "window_start": window_start,
        "window_end": window_start
        + timedelta(seconds=rng.choice([60, 60, 60, 300, 3600, 7000, 0, -60])),
    }


def _random_event(rng: random.Random) -> dict:
    return {
        "ts": rng.choice([_random_timestamp(rng).replace(tzinfo=None)] * 9 + [None]),
        "user_id": rng.choice([None, 1, 1, 2, 3]),
        "event_type": rng.choice([None, "", "view", "View"]),
        "value": rng.choice([None, -1.5, 0.25, 8.0]),
    }


def _random_ride_id(rng: random.Random, rides: int = 40) -> str | None:
    regular_id = f"ride-{rng.randrange(rides)}"
    return rng.choice(
        ["flood"] * 7 + [regular_id] * 11 + [None, "", "FLOOD", "fahrt-ü"]
    )


def _random_timestamp(rng: random.Random, first_hour: int = 0):
    return at(
        hours=first_hour + rng.randrange(30),
        minutes=rng.choice([0, 0, 0, 1, 5, 10]),
        seconds=rng.choice([0, 0, 0, 20, 30]),
        micros=rng.choice([0, 0, 0, 1, -1]),
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows

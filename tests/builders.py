"""Builders for small test inputs. All IDs, payloads and faults are synthetic."""

import json
import os
import time
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.schemas import ENVELOPE

MIDNIGHT = datetime(2024, 3, 9, tzinfo=UTC)

# Sentinel value that omits a field from the payload.
ABSENT = object()


def at(
    hours: float = 0, minutes: float = 0, seconds: float = 0, micros: int = 0
) -> datetime:
    """Return the timestamp at the given offset from `MIDNIGHT`."""
    return MIDNIGHT + timedelta(
        hours=hours, minutes=minutes, seconds=seconds, microseconds=micros
    )


def make_payload(**overrides) -> bytes:
    """Build a pickup payload in the standard terminal format. Overrides set to `ABSENT` are omitted."""
    fields = {
        "ride_id": "ride-1",
        "point_idx": 0,
        "latitude": 40.75,
        "longitude": -73.98,
        "timestamp": "2024-03-08T19:00:00.25-05:00",
        "meter_reading": 0.0,
        "meter_increment": 0.5,
        "ride_status": "pickup",
        "passenger_count": 2,
    } | overrides
    payload = {name: value for name, value in fields.items() if value is not ABSENT}
    return json.dumps(payload, separators=(",", ":"), ensure_ascii=False).encode()


def make_message(
    message_id: str, published_at: datetime, data: bytes | None = ABSENT, **overrides
) -> dict:
    """Wrap `data` in a message envelope. The default payload uses the publish time as its event time."""
    if data is ABSENT:
        data = make_payload(**{"timestamp": published_at.isoformat(), **overrides})
    return {
        "message_id": message_id,
        "publish_time": published_at,
        "attributes": None,
        "data": data,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from rows, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: StructType
) -> DataFrame:
    """Build a DataFrame from dict or tuple rows."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def add_parquet_file(
    directory: Path, rows: list[dict], schema: StructType = ENVELOPE
) -> Path:
    """Atomically add a Parquet file to a directory, with a later mtime than the existing files."""
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / f"{len(os.listdir(directory)):04d}-{uuid.uuid4().hex}.parquet"
    temp_path = path.with_name(f".{path.name}")
    time.sleep(0.01)
    pq.write_table(make_arrow_table(rows, schema), temp_path)
    return temp_path.rename(path)

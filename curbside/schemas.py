"""Constants for the ride feed and schemas for all tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PICKUP = "pickup"
ENROUTE = "enroute"
DROPOFF = "dropoff"

# A "stop" is a message with one of these statuses. Only stops are stored and counted.
STOP_STATUSES = (PICKUP, DROPOFF)

# Required payload fields, in validation order. A message missing any of them is rejected.
REQUIRED_FIELDS = ("ride_id", "timestamp", "ride_status", "passenger_count")

# Key columns of a windowed aggregate.
WINDOW_KEY = ["window_start", "window_end", "ride_status"]

# How long the broker keeps trying to deliver a message.
RETENTION_SECONDS = 6 * 3600

# Deduplication TTL for a message ID, from when it is first seen. Far exceeds any redelivery delay.
ID_RETENTION_SECONDS = 7 * 24 * 3600

# A table is partitioned by the UTC date of the first of these columns that its schema contains.
PARTITION_SOURCE_COLUMNS = (
    "processed",
    "window_start",
    "publish_time",
    "pickup_published",
    "first_published",
    "timestamp",
)

# Maximum duration of a valid ride.
MAX_RIDE_SECONDS = 6 * 3600

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ENVELOPE = columns(
    message_id=STRING,
    publish_time=TIME,
    attributes=MapType(STRING, STRING),
    data=BINARY,
)
DELIVERY = StructType([*ENVELOPE, *columns(delivery_id=LONG, delivery_time=TIME)])

PAYLOAD = columns(
    ride_id=STRING,
    point_idx=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timestamp=TIME,
    meter_reading=DOUBLE,
    meter_increment=DOUBLE,
    ride_status=STRING,
    passenger_count=LONG,
)

FILTERED_RECORDS = columns(
    ride_id=STRING,
    timestamp=TIME,
    ride_status=STRING,
    passenger_count=LONG,
    processed=TIME,
)
STATUS_COUNTS = columns(
    ride_status=STRING, count=LONG, window_start=TIME, window_end=TIME
)
PASSENGER_COUNTS = columns(sum_passengers=LONG, window_start=TIME, window_end=TIME)
ERROR_DETAILS = columns(
    error=STRING, error_offset=LONG, error_line=LONG, error_column=LONG
)
REJECTED_MESSAGES = StructType(
    [
        *columns(message_id=STRING, publish_time=TIME, reason=STRING, data=BINARY),
        *ERROR_DETAILS,
    ]
)
PARSED_MESSAGES = StructType(
    [*ENVELOPE[:2], *(PAYLOAD[name] for name in REQUIRED_FIELDS)]
)
MISSED_WINDOW = columns(window_start=TIME, window_end=TIME, clock_at_delivery=TIME)
LATE_MESSAGES = StructType([*PARSED_MESSAGES, *MISSED_WINDOW])
DROPPED_DUPLICATES = columns(
    ride_status=STRING, duplicates=LONG, window_start=TIME, window_end=TIME
)
RIDE_TOTALS = columns(
    window_start=TIME,
    window_end=TIME,
    ride_status=STRING,
    count=LONG,
    sum_passengers=LONG,
)

"""Data quality checks on the ingested pickups and dropoffs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    lit,
)

from curbside.functions.numbers import try_narrow_to_long, widen_long
from curbside.functions.times import SECOND, timestamp_literal, micros_between
from curbside.operators.parsing import is_stop
from curbside.schemas import DROPOFF, PICKUP, RETENTION_SECONDS
from curbside.sources.datasets import read_dataset

_UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_MAX_PASSENGERS = 6


def passenger_total_between(
    spark: SparkSession,
    data_dir: str,
    after: datetime = datetime(2024, 3, 5, 7, tzinfo=UTC),
    until: datetime = datetime(2024, 3, 5, 8, tzinfo=UTC),
) -> DataFrame:
    """Sum passengers picked up in the event-time range `(after, until]` to verify a stored sum."""
    event_time = col("timestamp")
    return (
        read_dataset(spark, data_dir, "filtered_records")
        .filter(col("ride_status") == PICKUP)
        .filter(
            (event_time > timestamp_literal(after))
            & (event_time <= timestamp_literal(until))
        )
        .agg(
            try_narrow_to_long(F.sum(widen_long("passenger_count"))).alias(
                "sum_passengers"
            )
        )
    )


def duplicate_check(
    spark: SparkSession, data_dir: str, status: str = DROPOFF
) -> DataFrame:
    """Count distinct and total ride IDs for `status`. A mismatch indicates duplicate records."""
    return (
        read_dataset(spark, data_dir, "filtered_records")
        .filter(
            (col("ride_status") == status) & (col("processed") < current_timestamp())
        )
        .agg(count_distinct("ride_id"), count("ride_id"))
        .toDF("distinct_recno", "all_recno")
    )


def list_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicated pickups and dropoffs, flagging those with conflicting passenger counts."""
    passengers_differ = F.min("passenger_count") != F.max("passenger_count")
    return (
        read_dataset(spark, data_dir, "filtered_records")
        .filter("ride_id IS NOT NULL")
        .groupBy("ride_id", "ride_status")
        .agg(
            count("*").alias("copies"),
            F.min("processed").alias("first_processed"),
            F.max("processed").alias("last_processed"),
            coalesce(passengers_differ, lit(False)).alias("passengers_differ"),
        )
        .filter("copies > 1")
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting null, malformed and out-of-range values, with min/max statistics."""
    lag = micros_between("timestamp", "processed")
    anomaly_conditions = {
        "null_ride_id": col("ride_id").isNull(),
        "null_timestamp": col("timestamp").isNull(),
        "null_passengers": col("passenger_count").isNull(),
        "odd_ride_id": ~col("ride_id").rlike(_UUID_PATTERN),
        "odd_status": col("ride_status").isNull() | ~is_stop(),
        "odd_passengers": ~col("passenger_count").between(1, _MAX_PASSENGERS),
        # `processed` is truncated to whole seconds, so a sub-second negative lag is expected.
        "from_future": lag <= -SECOND,
        "stale": lag > RETENTION_SECONDS * SECOND,
    }
    return read_dataset(spark, data_dir, "filtered_records").agg(
        count("*").alias("records"),
        *(
            count_if(condition).alias(name)
            for name, condition in anomaly_conditions.items()
        ),
        F.min("passenger_count").alias("min_passengers"),
        F.max("passenger_count").alias("max_passengers"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )

"""Assemble trips from captured ride points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from curbside.functions.geo import great_circle_km, is_valid_position
from curbside.functions.numbers import finite_or_null
from curbside.functions.times import seconds_between
from curbside.operators.parsing import is_stop
from curbside.schemas import (
    DOUBLE,
    DROPOFF,
    LONG,
    PAYLOAD,
    PICKUP,
    STRING,
    TIME,
    columns,
)

TRIPS = columns(
    ride_id=STRING,
    pickup_time=TIME,
    dropoff_time=TIME,
    seconds=DOUBLE,
    passenger_count=LONG,
    fare=DOUBLE,
    from_latitude=DOUBLE,
    from_longitude=DOUBLE,
    to_latitude=DOUBLE,
    to_longitude=DOUBLE,
    points=LONG,
)

_ENDPOINT_COLUMNS = ("from_latitude", "from_longitude", "to_latitude", "to_longitude")


def assemble_trips(points: DataFrame) -> DataFrame:
    """Return one `TRIPS` row for each ride ID with exactly one pickup and one dropoff.

    Identical rows are deduplicated. NaN and infinite values become null. Both shuffles use
    map-side aggregation, so a hot key costs one row per task.
    """
    is_pickup = col("ride_status") == PICKUP
    is_dropoff = col("ride_status") == DROPOFF

    def max_when(condition: Column, value: Column) -> Column:
        return F.max(when(condition, value))

    return (
        points.filter("ride_id IS NOT NULL")
        .select(*PAYLOAD.names)
        .distinct()
        .groupBy("ride_id")
        .agg(
            count_if(is_pickup).alias("pickups"),
            count_if(is_dropoff).alias("dropoffs"),
            count("*").alias("points"),
            max_when(is_pickup, col("timestamp")).alias("pickup_time"),
            max_when(is_pickup, col("passenger_count")).alias("passenger_count"),
            max_when(is_pickup, finite_or_null("latitude")).alias("from_latitude"),
            max_when(is_pickup, finite_or_null("longitude")).alias("from_longitude"),
            max_when(is_dropoff, col("timestamp")).alias("dropoff_time"),
            max_when(is_dropoff, finite_or_null("meter_reading")).alias("fare"),
            max_when(is_dropoff, finite_or_null("latitude")).alias("to_latitude"),
            max_when(is_dropoff, finite_or_null("longitude")).alias("to_longitude"),
        )
        .filter("pickups = 1 AND dropoffs = 1")
        .withColumn("seconds", seconds_between("pickup_time", "dropoff_time"))
        .select(*TRIPS.names)
    )


def assemble_trip_endpoints(points: DataFrame) -> DataFrame:
    """Assemble trips without the `points` count, so the scan only needs pickups and dropoffs."""
    return assemble_trips(points.filter(is_stop())).drop("points")


def assemble_geolocated_trips(points: DataFrame) -> DataFrame:
    """Assemble trips with valid coordinates at both endpoints and add the distance `direct_km`."""
    coordinates = [col(name) for name in _ENDPOINT_COLUMNS]
    return (
        assemble_trip_endpoints(points)
        .filter(
            is_valid_position(*coordinates[:2]) & is_valid_position(*coordinates[2:])
        )
        .withColumn("direct_km", great_circle_km(*coordinates))
    )

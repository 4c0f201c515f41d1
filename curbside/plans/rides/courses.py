"""Lifecycle audits, meter audits and distances computed from each ride's sequence of points."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    when,
)

from curbside.functions.geo import great_circle_km, is_valid_position
from curbside.functions.numbers import finite_or_null, is_finite
from curbside.functions.times import HOUR, micros_between, period_index
from curbside.operators.ordering import MAX, SUM, Measures, step_totals, count_measure
from curbside.operators.parsing import is_stop
from curbside.schemas import DROPOFF, PAYLOAD, PICKUP
from curbside.sources.datasets import read_dataset

_BITS_PER_WORD_LOG2 = 6


def ride_lifecycle_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that fail the lifecycle checks, with their violations.

    A valid ride has one pickup, no missing points, one later dropoff and a fixed passenger count.

    Point indexes are tracked in a bitmap of 64-bit words, so partial aggregation reduces a ride's
    enroute points to about one row before the first shuffle. Only its stops remain separate rows.
    """
    point_idx = when(col("point_idx") >= 0, col("point_idx"))
    # Only the low six bits of the shift amount are used, which give the bit offset in the word.
    bit_mask = call_function("shiftleft", lit(1).cast("long"), point_idx)
    partial_aggs = (
        read_dataset(spark, data_dir, "ride_points")
        .filter("ride_id IS NOT NULL")
        .groupBy(
            "ride_id",
            shiftright(point_idx, _BITS_PER_WORD_LOG2).alias("word"),
            when(is_stop(), struct(*PAYLOAD.names[1:])).alias("stop"),
        )
        .agg(
            bit_or(bit_mask).alias("bits"),
            F.max(point_idx).alias("last_index"),
            F.min("passenger_count").alias("fewest"),
            F.max("passenger_count").alias("most"),
        )
    )
    is_pickup, is_dropoff = (
        col("stop.ride_status").eqNullSafe(status) for status in (PICKUP, DROPOFF)
    )
    partial_aggs = partial_aggs.withColumns(
        {
            "pickups": is_pickup.cast("int"),
            "dropoffs": is_dropoff.cast("int"),
            "first_pickup": when(is_pickup, col("stop.timestamp")),
            "first_dropoff": when(is_dropoff, col("stop.timestamp")),
        }
    )
    agg_exprs = [
        *(F.sum(name).alias(name) for name in ("pickups", "dropoffs")),
        *(
            F.min(name).alias(name)
            for name in ("first_pickup", "first_dropoff", "fewest")
        ),
        *(F.max(name).alias(name) for name in ("last_index", "most")),
    ]
    rides = (
        partial_aggs.groupBy("ride_id", "word")
        .agg(bit_or("bits").alias("bits"), *agg_exprs)
        .groupBy("ride_id")
        .agg(F.sum(bit_count("bits")).alias("indexes"), *agg_exprs)
    )
    return rides.select(
        "ride_id",
        "pickups",
        "dropoffs",
        coalesce(col("last_index") - col("indexes") + 1, lit(0)).alias(
            "missing_points"
        ),
        coalesce(col("first_dropoff") < col("first_pickup"), lit(False)).alias(
            "reversed"
        ),
        coalesce(col("fewest") != col("most"), lit(False)).alias("passengers_vary"),
    ).filter(
        "pickups != 1 OR dropoffs != 1 OR missing_points > 0 OR reversed OR passengers_vary"
    )


def meter_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Return rides whose meter reading decreases or deviates from `point_idx * meter_increment`."""
    readings = read_dataset(spark, data_dir, "ride_points").filter(
        col("ride_id").isNotNull()
        & col("timestamp").isNotNull()
        & is_finite("meter_reading")
    )
    sort_cols = ["timestamp", "meter_reading"]
    tiebreakers = [
        name for name in PAYLOAD.names if name not in ("ride_id", *sort_cols)
    ]

    def step_measures(previous: Column, point: Column) -> Measures:
        reading = point["meter_reading"]
        expected = point["point_idx"] * finite_or_null(point["meter_increment"])
        return {
            "readings": count_measure(),
            "falls": count_measure(reading < previous["meter_reading"]),
            "off_step": count_measure(F.abs(reading - expected) > tolerance),
            "max_reading": (MAX, reading),
        }

    rides = step_totals(
        readings, "ride_id", sort_cols + tiebreakers, step_measures, _time_bucket()
    )
    return rides.filter("falls > 0 OR off_step > 0")


def ride_distances(
    spark: SparkSession, data_dir: str, max_speed_kmh: float = 200.0
) -> DataFrame:
    """Return the distance travelled per ride, excluding GPS jumps that exceed `max_speed_kmh`."""
    positions = (
        read_dataset(spark, data_dir, "ride_points")
        .filter("ride_id IS NOT NULL AND timestamp IS NOT NULL")
        .filter(is_valid_position(col("latitude"), col("longitude")))
    )

    def step_measures(previous: Column, point: Column) -> Measures:
        km = great_circle_km(
            previous["latitude"],
            previous["longitude"],
            point["latitude"],
            point["longitude"],
        )
        is_jump = (
            km
            > max_speed_kmh
            * micros_between(previous["timestamp"], point["timestamp"])
            / HOUR
        )
        valid_km = when(~is_jump, km).otherwise(0.0)
        return {
            "points": count_measure(),
            "jumps": count_measure(is_jump),
            "km": (SUM, valid_km),
        }

    sort_cols = ["timestamp", "latitude", "longitude"]
    return step_totals(positions, "ride_id", sort_cols, step_measures, _time_bucket())


def _time_bucket() -> Column:
    """Bucket points by hour to limit skew: most rides fit in one bucket, but hot keys are split."""
    return period_index("timestamp", HOUR)

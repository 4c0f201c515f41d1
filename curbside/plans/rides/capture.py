"""Profiling and sampling of the captured feed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    xxhash64,
)

from curbside.functions.times import DAY, HOUR, floor_time, utc_date
from curbside.schemas import BINARY, LONG, PAYLOAD, TIME, columns
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import get_output_table

HOURLY_SKETCHES = columns(hour=TIME, points=LONG, sketch=BINARY)

# 2^14 registers: 16 KB per hour, and a standard error of 0.8%.
_SKETCH_REGISTERS_LOG2 = 14

# A frequent-items sketch has an error of at most 3.5 / counters of the row count. This many
# counters per possible heavy hitter keep the error below a tenth of the frequency threshold.
_COUNTERS_PER_HEAVY_HITTER = 40

_SAMPLING_BUCKETS = 1 << 32


def status_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message count, ride count and share per status, including misspelt and null ones."""
    points = read_dataset(spark, data_dir, "ride_points")
    return (
        points.groupBy("ride_status")
        .agg(count("*").alias("messages"), count_distinct("ride_id").alias("rides"))
        .withColumn("share", col("messages") / points.agg(count("*")).scalar())
    )


def approx_distinct_rides(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write hourly HyperLogLog sketches and estimate distinct rides by hour, by day and overall."""
    sketch_table = get_output_table(spark, target, HOURLY_SKETCHES)
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs here.
    sketch = hll_sketch_agg(xxhash64("ride_id"), _SKETCH_REGISTERS_LOG2)
    sketch_table.replace(
        _read_timestamped_points(spark, data_dir)
        .groupBy(floor_time("timestamp", HOUR).alias("hour"))
        .agg(count("*").alias("points"), sketch.alias("sketch"))
    )
    return estimate_rides(sketch_table.read())


def estimate_rides(sketches: DataFrame) -> DataFrame:
    """Roll up `HOURLY_SKETCHES` into hourly, daily and overall point and distinct ride counts."""
    periods = create_map(
        lit("hour"), "hour", lit("day"), floor_time("hour", DAY), lit("all"), lit(None)
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("points").alias("points"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("rides"),
        )
    )


def approx_noisy_rides(
    spark: SparkSession, data_dir: str, min_fraction: float = 0.01
) -> DataFrame:
    """Find heavy hitters: ride IDs with at least `min_fraction` of a UTC day's messages.

    Uses one fixed-size sketch per day. There are no false negatives, but IDs down to about 75% of
    `min_fraction` may also be returned.
    """
    threshold = 0.75 * min_fraction
    top_k = math.ceil(2 / min_fraction)
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_HITTER / min_fraction)
    frequent_items = expr(f"approx_top_k(ride_id, {top_k}, {num_counters})")
    return (
        _read_timestamped_points(spark, data_dir)
        .groupBy(utc_date("timestamp").alias("day"))
        .agg(frequent_items.alias("frequent"), count("*").alias("day_messages"))
        .select("day", inline("frequent").alias("ride_id", "messages"), "day_messages")
        .filter(col("messages") >= threshold * col("day_messages"))
    )


def sample_test_rides(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fraction: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Write all points of a `fraction` of the rides as test input, and summarise each sampled ride.

    Sampling hashes the ride ID and the seed, so it is stable across reruns and as the data grows.
    """
    bucket = pmod(xxhash64(lit(seed), "ride_id"), lit(_SAMPLING_BUCKETS))
    is_sampled = col("ride_id").isNotNull() & (bucket < fraction * _SAMPLING_BUCKETS)
    sample_table = get_output_table(spark, target, PAYLOAD)
    sample_table.replace(
        read_dataset(spark, data_dir, "ride_points").filter(is_sampled)
    )
    return (
        sample_table.read()
        .groupBy("ride_id")
        .agg(
            count("*").alias("points"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )


def _read_timestamped_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = read_dataset(spark, data_dir, "ride_points")
    return points.filter("ride_id IS NOT NULL AND timestamp IS NOT NULL")

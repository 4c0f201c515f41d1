"""Arrival ordering of a subscription's messages, and the event-time clock derived from it.

The `arrival` struct column sorts deliveries in arrival order. Its `block` field identifies a
contiguous range small enough for one task to sort, and has `time` as its first field. Its `place`
field is the sort key within the block.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, shiftright, struct, xxhash64

from curbside.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_index,
    seconds_between,
)
from curbside.operators.ordering import MAX, with_running_aggregates

_ROWS_PER_BLOCK_LOG2 = 18


def arrival_by_log() -> Column:
    """Build `arrival` from the broker's `delivery_time`, breaking ties by `delivery_id`."""
    block = struct(floor_time("delivery_time", MINUTE).alias("time"))
    return _arrival_struct(block, struct("delivery_time", "delivery_id"))


def arrival_by_row() -> Column:
    """Build `arrival` from the Parquet file's modification time and the row index.

    Select this directly on the file source. Ties in modification time are broken by a hash of the
    file name, which avoids storing a path on every row.
    """
    row_index = col("_metadata.row_index")
    block = struct(
        col("_metadata.file_modification_time").alias("time"),
        xxhash64("_metadata.file_name").alias("file"),
        shiftright(row_index, _ROWS_PER_BLOCK_LOG2).alias("part"),
    )
    return _arrival_struct(block, row_index)


def with_delivery_clock(deliveries: DataFrame) -> DataFrame:
    """Replace `arrival` with `clock`, the inclusive running max of `publish_time` in arrival order.

    The max is computed within blocks, across the blocks of each hour, and across hours, so the
    single-partition window sees only one row per hour. `deliveries` is evaluated twice.
    """
    preceding = (Window.unboundedPreceding, -1)
    prior_hours_window = Window.orderBy("hour").rowsBetween(*preceding)
    prior_blocks_window = (
        Window.partitionBy("hour").orderBy("block").rowsBetween(*preceding)
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    df = deliveries.select("*", "arrival.*").drop("arrival")
    blocks = df.groupBy("block").agg(F.max("publish_time").alias("newest"))
    blocks = blocks.withColumn("hour", period_index("block.time", HOUR))
    hours = blocks.groupBy("hour").agg(F.max("newest").alias("newest"))
    hours = hours.select(
        "hour", F.max("newest").over(prior_hours_window).alias("newest")
    )
    prefix_max = (
        # The row holding the max of all prior hours has a null block, so it sorts first in its hour.
        blocks.unionByName(hours, allowMissingColumns=True)
        .select("block", F.max("newest").over(prior_blocks_window).alias("carried"))
        .filter("block.time IS NOT NULL")
    )
    return (
        df.withColumn("clock", F.max("publish_time").over(running_window))
        .join(prefix_max, "block")
        .withColumn("clock", greatest("clock", "carried"))
        .drop("block", "place", "carried")
    )


def compute_safe_lateness(deliveries: DataFrame) -> int:
    """Return an allowed lateness, in seconds, that drops no deliveries regardless of batching.

    It exceeds the largest lag between the running max publish time and a file's min publish time.
    Files that become available at the same time can arrive in any order, so they are treated as one.
    """
    files = deliveries.groupBy("available").agg(
        F.min("publish_time").alias("oldest"), F.max("publish_time").alias("newest")
    )
    day = period_index("available", DAY)
    with_clock = with_running_aggregates(
        files, MAX, {"clock": col("newest")}, order=["available"], block=day
    )
    return (
        math.floor(
            with_clock.agg(F.max(seconds_between("oldest", "clock"))).first()[0] or 0
        )
        + 1
    )


def _arrival_struct(block: Column, position: Column) -> Column:
    return struct(block.alias("block"), position.alias("place")).alias("arrival")

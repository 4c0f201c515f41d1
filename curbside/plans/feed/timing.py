"""Message throughput, and the skew between publish time and event time."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from curbside.functions.times import HOUR, SECOND, floor_time, micros_between
from curbside.operators.arrivals import with_delivery_clock
from curbside.operators.parsing import distinct_stops
from curbside.sources.datasets import get_ordered_subscription, read_dataset


def message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, mean and peak rates, and the count left after the status filter.

    Used for capacity planning. The rates need only message metadata, so the payload column is
    read just once, to compute `kept`.
    """
    deliveries = read_dataset(spark, data_dir, "ride_messages")
    rates = (
        deliveries.groupBy(floor_time("publish_time", SECOND).alias("second"))
        .agg(
            count("*").alias("deliveries"),
            count_distinct("message_id").alias("messages"),
        )
        .groupBy(floor_time("second", HOUR).alias("window_start"))
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            (F.sum("messages") / (HOUR // SECOND)).alias("mean_per_second"),
            F.max("messages").alias("peak_per_second"),
        )
    )
    stop_counts = (
        distinct_stops(deliveries)
        .groupBy(floor_time("publish_time", HOUR).alias("window_start"))
        .agg(count("*").alias("kept"))
    )
    return rates.join(stop_counts, "window_start", "left").fillna({"kept": 0})


def window_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly stops by publish time and by event time, and those whose two hours differ."""
    publish_hour = col("publish_hour")
    source_hour = col("source_hour")
    transitions = (
        _read_timestamped_stops(spark, data_dir)
        .groupBy(
            "ride_status",
            floor_time("publish_time", HOUR).alias("publish_hour"),
            floor_time("timestamp", HOUR).alias("source_hour"),
        )
        .agg(count("*").alias("stops"))
        .withColumn("moved", publish_hour != source_hour)
    )
    is_publish_hour = col("clock") == "publish_hour"
    has_moved = col("moved")
    count_conditions = {
        "by_publish": is_publish_hour,
        "by_source": ~is_publish_hour,
        "moved_in": is_publish_hour & has_moved,
        "moved_out": ~is_publish_hour & has_moved,
    }
    hour_cols = ["publish_hour", "source_hour"]
    return (
        transitions.unpivot(
            ["ride_status", "stops", "moved"], hour_cols, "clock", "window_start"
        )
        .groupBy("window_start", "ride_status")
        .agg(
            *(
                F.sum(when(condition, col("stops")).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )


def lateness_tradeoff(
    spark: SparkSession,
    data_dir: str,
    window_lengths: Sequence[int] = (60, 3600),
    lateness_thresholds: Sequence[int] = (0, 10, 20, 60, 600, 3600),
) -> DataFrame:
    """Return the fraction of stops dropped per event-time window length and lateness in seconds."""

    def lateness_metrics(window_seconds: int, lateness_seconds: int) -> Column:
        elapsed = micros_between(
            floor_time("timestamp", window_seconds * SECOND), "publish_time"
        )
        return struct(
            lit(window_seconds).alias("window_seconds"),
            lit(lateness_seconds).alias("hold_seconds"),
            count("*").alias("messages"),
            count_if(elapsed >= (window_seconds + lateness_seconds) * SECOND).alias(
                "missed"
            ),
        )

    metrics = array(
        [
            lateness_metrics(*pair)
            for pair in product(window_lengths, lateness_thresholds)
        ]
    )
    return (
        _read_timestamped_stops(spark, data_dir)
        .agg(metrics.alias("outcomes"))
        .select(inline("outcomes"))
        .withColumn("missed_share", try_divide("missed", "messages"))
    )


def delivery_disorder(
    spark: SparkSession,
    data_dir: str,
    lateness_thresholds: Sequence[int] = (0, 10, 60, 600, 3600, 21600),
    subscription: str = "ride_messages",
) -> DataFrame:
    """Count the messages that could be dropped at each candidate allowed lateness, in seconds.

    A message is at risk if, on first delivery, it lags the latest publish time seen so far by more
    than the threshold. Whether it is actually dropped depends on the micro-batch boundaries.
    Arrival order comes from the subscription's delivery log, or from row order if it has none.
    """
    deliveries = get_ordered_subscription(spark, data_dir, subscription).read(spark)
    lag_micros = col("behind")
    metrics = [
        struct(
            lit(seconds).alias("lateness_seconds"),
            count("*").alias("messages"),
            count_if(lag_micros > seconds * SECOND).alias("at_risk"),
            avg((lag_micros > seconds * SECOND).cast("int")).alias("at_risk_share"),
            (F.max(lag_micros) / SECOND).alias("worst_seconds"),
        )
        for seconds in lateness_thresholds
    ]
    return (
        with_delivery_clock(deliveries.select("message_id", "publish_time", "arrival"))
        .groupBy("message_id")
        .agg(F.min(micros_between("publish_time", "clock")).alias("behind"))
        .agg(array(metrics).alias("outcomes"))
        .select(inline("outcomes"))
    )


def _read_timestamped_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_dataset(spark, data_dir, "ride_messages")
    return distinct_stops(messages, "ride_status", "timestamp").filter(
        "timestamp IS NOT NULL"
    )

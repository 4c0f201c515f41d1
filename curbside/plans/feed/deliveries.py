"""Backlog, latency and redelivery reports based on the broker's delivery log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    md5,
    stack,
    struct,
    unhex,
)

from curbside.functions.times import (
    HOUR,
    SECOND,
    floor_time,
    micros_between,
    seconds_between,
    shift_time,
)
from curbside.operators.intervals import active_intervals_by_minute
from curbside.operators.ranks import compute_order_statistics, percentile_rank
from curbside.schemas import RETENTION_SECONDS
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import materialize

_DELAY_PERCENTILES = {"p50": 50, "p99": 99, "longest": 100}


def unacknowledged_by_minute(
    spark: SparkSession, data_dir: str, retention_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Report the count and maximum age of unacknowledged messages at each minute boundary.

    A message is pending from its publish time until its first acknowledgement or the end of the
    subscription's retention period. `expiring` counts pending messages that will eventually expire.
    """
    messages = _read_lifecycle_timestamps(spark, data_dir)
    expiry_time = shift_time("published", retention_seconds * SECOND)
    will_expire = coalesce(col("acknowledged") > expiry_time, lit(True)).cast("int")
    intervals = messages.withColumn("released", least("acknowledged", expiry_time))
    return active_intervals_by_minute(
        intervals, "published", "released", will_expire
    ).select(
        "at_time",
        col("spans").alias("unacknowledged"),
        col("amount").alias("expiring"),
        seconds_between("earliest", "at_time").alias("oldest_age_seconds"),
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles, in seconds, per publish hour and stage.

    The `delivery` stage runs from publish to first delivery and grows when the consumer is down.
    `handling` runs from there to the first acknowledgement and grows when the job's output stalls.
    """
    stages = stack(
        lit(2),
        lit("delivery"),
        micros_between("published", "delivered"),
        lit("handling"),
        micros_between("delivered", "acknowledged"),
    )
    hour = floor_time("published", HOUR).alias("window_start")
    delays = _read_lifecycle_timestamps(spark, data_dir).select(
        hour, stages.alias("stage", "delay")
    )
    delays = materialize(delays.filter("delay IS NOT NULL"), "delays")
    ranks = {
        name: percentile_rank(percent) for name, percent in _DELAY_PERCENTILES.items()
    }
    return compute_order_statistics(
        delays, ["window_start", "stage"], "delay", ranks
    ).select(
        "window_start",
        "stage",
        col("size").alias("messages"),
        *((col(name) / SECOND).alias(name) for name in ranks),
    )


def redelivery_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries by whether the message was already acknowledged and whether it changed.

    `longest_gap_seconds` is measured from the first delivery and is the minimum time a job must
    retain IDs for deduplication. A redelivery is `changed` if its publish time or payload differs
    from the first delivery's.
    """
    content = struct("publish_time", unhex(md5("data")).alias("digest")).alias(
        "content"
    )
    deliveries = read_dataset(spark, data_dir, "ride_deliveries").select(
        "message_id",
        "ack_time",
        struct("delivery_time", "delivery_id", content).alias("own"),
    )
    messages = deliveries.groupBy("message_id").agg(
        F.min("own").alias("first"),
        F.min("ack_time").alias("first_ack"),
        count("*").alias("n"),
    )
    redelivered = deliveries.join(
        materialize(messages.filter("n > 1"), "repeated"), "message_id"
    )
    is_after_ack = coalesce(col("first_ack") < col("own.delivery_time"), lit(False))
    gap = seconds_between("first.delivery_time", "own.delivery_time")
    return (
        redelivered.filter("own.delivery_id != first.delivery_id")
        .groupBy(
            is_after_ack.alias("after_acknowledgement"),
            (col("own.content") != col("first.content")).alias("changed"),
        )
        .agg(count("*").alias("redeliveries"), F.max(gap).alias("longest_gap_seconds"))
    )


def _read_lifecycle_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's earliest `published`, `delivered` and `acknowledged` timestamps."""
    deliveries = read_dataset(spark, data_dir, "ride_deliveries")
    return deliveries.groupBy("message_id").agg(
        F.min("publish_time").alias("published"),
        F.min("delivery_time").alias("delivered"),
        F.min("ack_time").alias("acknowledged"),
    )

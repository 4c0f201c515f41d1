"""Parse, validate and profile a subscription's message payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, inline, when

from curbside.operators.parsing import (
    is_stop,
    parse_and_validate,
    nonstandard_payload_shape,
    standard_payload_shape,
    valid_messages,
)
from curbside.schemas import REQUIRED_FIELDS
from curbside.sources.datasets import read_dataset


def parse_messages(
    spark: SparkSession, data_dir: str, subscription: str = "ride_messages"
) -> DataFrame:
    """Return deduplicated valid messages of any status, with the four fields the jobs use."""
    messages = valid_messages(read_dataset(spark, data_dir, subscription))
    # Redeliveries are exact copies, so distinct() is enough to deduplicate by message ID.
    return messages.select("message_id", "publish_time", *REQUIRED_FIELDS).distinct()


def message_verdicts(
    spark: SparkSession, data_dir: str, subscription: str = "test_messages"
) -> DataFrame:
    """Label each message with 'keep', 'filtered' (excluded by status) or its rejection reason."""
    fields = ("ride_status", "passenger_count")
    is_valid_stop = col("reason").isNull() & is_stop()
    verdict = coalesce("reason", when(is_valid_stop, "keep").otherwise("filtered"))
    return (
        parse_and_validate(read_dataset(spark, data_dir, subscription), fields)
        .select(
            "message_id",
            verdict.alias("verdict"),
            *(when(is_valid_stop, col(name)).alias(name) for name in fields),
        )
        .distinct()
    )


def payload_field_profile(
    spark: SparkSession, data_dir: str, subscription: str = "ride_messages"
) -> DataFrame:
    """Report the message count and first/last occurrence of each top-level key and JSON type.

    Messages are pre-aggregated by payload shape, with the standard shape encoded as null. This
    avoids shuffling nine rows per message or their field names.
    """
    shape_counts = (
        read_dataset(spark, data_dir, subscription)
        .select(
            "message_id", "publish_time", nonstandard_payload_shape().alias("shape")
        )
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
        )
    )
    return (
        shape_counts.select("*", inline(coalesce("shape", standard_payload_shape())))
        .groupBy("field", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )

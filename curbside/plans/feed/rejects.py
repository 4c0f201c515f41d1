"""Reports on invalid messages by rejection reason and by sender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    inline_outer,
    map_entries,
    sort_array,
    struct,
    try_validate_utf8,
)

from curbside.operators.parsing import parse_and_validate, stops_and_rejects
from curbside.operators.windows import MESSAGE_ORDER
from curbside.sources.datasets import read_dataset


def rejects_by_reason(
    spark: SparkSession, data_dir: str, subscription: str = "ride_messages"
) -> DataFrame:
    """Report the message count, time range and first payload for each rejection reason."""
    first_message = F.min(struct(*MESSAGE_ORDER, "data"))
    return (
        stops_and_rejects(read_dataset(spark, data_dir, subscription))
        .filter("reason IS NOT NULL")
        .groupBy("reason")
        .agg(
            count_distinct("message_id").alias("messages"),
            first_message["publish_time"].alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
            first_message["message_id"].alias("first_message_id"),
            try_validate_utf8(first_message["data"].cast("string")).alias(
                "first_payload"
            ),
        )
    )


def rejects_by_sender(
    spark: SparkSession, data_dir: str, subscription: str = "ride_messages"
) -> DataFrame:
    """Compute the rejection rate for each sender tag and value, such as firmware version.

    A message is counted under each of its tags, or under a null tag if it has none.
    """
    tags = sort_array(map_entries("attributes")).alias("tags")
    return (
        parse_and_validate(read_dataset(spark, data_dir, subscription), ())
        .select("message_id", "reason", tags)
        .distinct()
        .select("reason", inline_outer("tags").alias("tag", "value"))
        .groupBy("tag", "value")
        .agg(count("*").alias("messages"), count("reason").alias("rejected"))
        .withColumn("reject_share", col("rejected") / col("messages"))
    )

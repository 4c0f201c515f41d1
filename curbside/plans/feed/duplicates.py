"""Reports on the sources of duplicate stops and the effectiveness of deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    inline,
    lit,
    sha2,
    struct,
    unhex,
)

from curbside.functions.times import SECOND, period_index
from curbside.operators.membership import BloomFilter
from curbside.operators.parsing import distinct_stops, valid_stops
from curbside.operators.windows import Windows, aggregate_ride_totals
from curbside.schemas import WINDOW_KEY
from curbside.sources.datasets import read_dataset


def duplicates_dropped(
    spark: SparkSession, data_dir: str, window_seconds: int = 3600
) -> DataFrame:
    """Compute counts and passenger sums per window, before and after deduplicating rides."""
    messages = read_dataset(spark, data_dir, "ride_messages")
    stops = distinct_stops(messages, "ride_id", "ride_status", "passenger_count")
    return aggregate_ride_totals(stops, Windows(window_seconds)).select(
        *WINDOW_KEY,
        col("count_all").alias("messages"),
        col("count").alias("rides"),
        "duplicates",
        "passengers_all",
        col("passengers").alias("passengers_first"),
    )


def duplicate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stop deliveries by cause: 'first', 'redelivered' by the broker, 'republished' by the
    source with an identical payload, or 'conflicting' with a different payload.

    Each count is a difference of distinct counts, which avoids sorting each ride's deliveries.
    """
    payload_hash = unhex(sha2("data", 256)).alias("payload")
    messages = (
        valid_stops(read_dataset(spark, data_dir, "ride_messages"))
        .filter("ride_id IS NOT NULL")
        .groupBy("ride_status", "ride_id", payload_hash, "message_id")
        .agg(F.count("*").alias("deliveries"))
    )
    ride_count = count_distinct("ride_id")
    payload_count = count_distinct("payload")
    counts_by_kind = {
        "first": ride_count,
        "conflicting": payload_count - ride_count,
        "republished": F.count("*") - payload_count,
        "redelivered": F.sum("deliveries") - F.count("*"),
    }
    return (
        messages.groupBy("ride_status")
        .agg(*(count.alias(kind) for kind, count in counts_by_kind.items()))
        .unpivot("ride_status", list(counts_by_kind), "kind", "deliveries")
        .filter("deliveries > 0")
    )


def dedup_leakage(
    spark: SparkSession,
    data_dir: str,
    window_lengths: Sequence[int] = (60, 3600, 86400),
) -> DataFrame:
    """Count cross-window duplicates missed by deduplication, for each window length in seconds."""
    stops = distinct_stops(
        read_dataset(spark, data_dir, "ride_messages"), "ride_id", "ride_status"
    )
    message_count = F.count("*")

    def count_duplicates(*extra_keys: Column) -> Column:
        # Wrap the ID in a struct so that count_distinct does not skip nulls.
        return message_count - count_distinct(struct("ride_id", *extra_keys))

    counts_by_length = [
        struct(
            lit(seconds).alias("window_seconds"),
            count_duplicates(period_index("publish_time", seconds * SECOND)).alias(
                "caught"
            ),
        )
        for seconds in window_lengths
    ]
    return (
        stops.groupBy("ride_status")
        .agg(
            message_count.alias("messages"),
            count_duplicates().alias("repeats"),
            array(counts_by_length).alias("lengths"),
        )
        .select("*", inline("lengths"))
        .select("window_seconds", "ride_status", "messages", "repeats", "caught")
        .withColumn("leaked", col("repeats") - col("caught"))
    )


def history_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each incoming (ride, status) key that may already have been ingested.

    The check uses a Bloom filter with two bytes per ingested record. It has no false negatives, so
    only the few keys flagged `maybe_seen` need a lookup in the full history.
    """
    keys = ["ride_id", "ride_status"]
    history = read_dataset(spark, data_dir, "filtered_records")
    bloom_filter = BloomFilter.of(history, keys, capacity=history.count())
    stops = valid_stops(read_dataset(spark, data_dir, "ride_messages"))
    return bloom_filter.check(
        stops.filter("ride_id IS NOT NULL").select(keys).distinct(), "maybe_seen"
    )

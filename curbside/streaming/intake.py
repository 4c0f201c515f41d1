"""Ingest each message once, on first delivery, regardless of lateness or publish time.

Deduplication state expires by processing time rather than publish time. This keeps the state
bounded while ensuring that no first delivery falls behind the watermark.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    min_by,
    struct,
    when,
)

from curbside.functions.times import SECOND, floor_time
from curbside.operators.copies import deduplicate_within_batches
from curbside.streaming.runner import BatchWriter, StreamRun


def deduplicate_by_message_id(run: StreamRun, df: DataFrame) -> DataFrame:
    """Return one row for each `message_id` that the job has not seen before.

    Heartbeats (rows flagged by `is_beat`) do not mark their ID as seen. They are downsampled, so
    only the latest of thousands is kept.
    """
    if "is_beat" in df.columns:
        prededuplicated_df = _prededuplicate_with_heartbeats(df)
        dedup_keys = ["message_id", "_beat_time"]
    else:
        prededuplicated_df = deduplicate_within_batches(df, ["message_id"])
        dedup_keys = ["message_id"]
    return (
        prededuplicated_df.withColumn("_seen_at", current_timestamp())
        .withWatermark("_seen_at", f"{run.memory_seconds} seconds")
        .dropDuplicatesWithinWatermark(dedup_keys)
        .drop("_seen_at", "_beat_time")
    )


def take_messages(
    run: StreamRun,
    select_messages: Callable[[DataFrame], DataFrame],
    columns: Sequence[str],
    sink: BatchWriter,
    with_beats: bool = False,
) -> None:
    """Run a job that sends `sink` the first delivery of each message `select_messages` keeps.

    Output rows have `message_id`, `publish_time`, `columns`, and the batch time as `processed`.

    `with_beats` adds heartbeat rows that only advance the event-time clock: all other messages and
    the run's ticks. They carry only a `publish_time` and are flagged by `is_beat`. On an ordered
    subscription, every row except ticks also has `arrival`.

    Instead of dropping the other messages, `select_messages` may flag them in an `is_beat` column,
    which avoids an extra scan of the subscription for heartbeats.
    """
    deliveries = run.messages()
    is_ordered = "arrival" in deliveries.columns
    envelope_columns = ["message_id", "publish_time", *["arrival"] * is_ordered]
    selected_df = select_messages(deliveries)
    has_heartbeat_flag = "is_beat" in selected_df.columns
    if has_heartbeat_flag and run.checkpoint.scans_beats_apart():
        selected_df = selected_df.filter("NOT is_beat")
        has_heartbeat_flag = False
    selected_df = selected_df.select(
        *dict.fromkeys([*envelope_columns, *columns, *["is_beat"] * has_heartbeat_flag])
    )
    if is_ordered:
        # Spark's built-in deduplication keeps an arbitrary duplicate per batch, not the first.
        new_ids = deduplicate_by_message_id(
            run, deliveries.select("message_id")
        ).withColumn("_is_new", lit(True))
        if has_heartbeat_flag:
            streams = [selected_df, new_ids]
        else:
            streams = [
                _with_heartbeat_flag(selected_df, False),
                _with_heartbeat_flag(deliveries.select(*envelope_columns), True),
                new_ids,
            ]
    elif has_heartbeat_flag:
        streams = [deduplicate_by_message_id(run, selected_df)]
    else:
        streams = [
            _with_heartbeat_flag(deduplicate_by_message_id(run, selected_df), False)
        ]
        streams += [
            _with_heartbeat_flag(deliveries.select("publish_time"), True)
        ] * with_beats
    if with_beats:
        streams.append(_with_heartbeat_flag(run.ticks(), True))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        first_deliveries = _select_first_deliveries(batch) if is_ordered else batch
        sink(
            first_deliveries if with_beats else first_deliveries.filter("NOT is_beat"),
            write_id,
        )

    run.execute(
        combined_df.withColumn("processed", floor_time(current_timestamp(), SECOND)),
        write_batch,
    )


def _with_heartbeat_flag(df: DataFrame, is_heartbeat: bool) -> DataFrame:
    return df.withColumn("is_beat", lit(is_heartbeat))


def _prededuplicate_with_heartbeats(df: DataFrame) -> DataFrame:
    """Apply `deduplicate_within_batches`, keeping the latest heartbeat, keyed by `_beat_time`."""
    is_heartbeat = col("is_beat")
    publish_time = col("publish_time")
    keyed_df = (
        df.filter(~is_heartbeat | publish_time.isNotNull())
        .withColumn("message_id", when(~is_heartbeat, col("message_id")))
        .withColumn("_beat_time", when(is_heartbeat, publish_time))
    )
    deduplicated_df = deduplicate_within_batches(
        keyed_df, ["message_id", "is_beat"], greatest=["_beat_time"]
    )
    return deduplicated_df.withColumn(
        "publish_time", coalesce("_beat_time", publish_time)
    )


def _select_first_deliveries(batch: DataFrame) -> DataFrame:
    """Return all ticks and each new message's first delivery (as a heartbeat if not selected)."""
    row_struct = struct(*(name for name in batch.columns if name != "_is_new"))
    sort_key = when(col("_is_new").isNull(), struct("arrival", "is_beat"))
    tick_time = when(col("message_id").isNull(), col("publish_time"))
    first_deliveries = batch.groupBy("message_id", tick_time).agg(
        min_by(row_struct, sort_key).alias("first"), F.max("_is_new").alias("is_new")
    )
    return first_deliveries.filter("is_new OR message_id IS NULL").select("first.*")

"""Jobs that deduplicate rides across window boundaries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from curbside.functions.times import SECOND, micros_between
from curbside.operators.history import RideHistory, indexed_history, ride_status_key
from curbside.operators.parsing import valid_stops
from curbside.operators.windows import HOURLY, MESSAGE_ORDER, Windows, window_bounds
from curbside.schemas import LONG, STRING, TIME, WINDOW_KEY, columns
from curbside.sources.datasets import get_dataset_table
from curbside.sources.tables import Table
from curbside.sources.workspace import materialize_temporarily
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun
from curbside.streaming.watermarks import Watermark

DEDUPLICATED_STOPS = columns(
    message_id=STRING,
    publish_time=TIME,
    ride_id=STRING,
    ride_status=STRING,
    passenger_count=LONG,
)
NEW_RIDE_COUNTS = columns(
    window_start=TIME, window_end=TIME, ride_status=STRING, count=LONG, seen_before=LONG
)

_DEFAULT_LOOKBACK_SECONDS = 3 * 3600


def run_lookback_dedup(
    run: StreamRun, target: Table, lookback_seconds: int = _DEFAULT_LOOKBACK_SECONDS
) -> None:
    """Append each stop event unless the same ride and status occurred within the lookback period.

    Time is split into lookback-sized buckets. Only a ride's first stop in a bucket is a candidate,
    and it is kept if the previous bucket's last stop is outside the lookback. A two-bucket sliding
    window covers both, so this takes one aggregation with two state rows per ride, regardless of
    arrival order.
    """
    run.checkpoint.pin(lookback_seconds=lookback_seconds)
    lookback_micros = lookback_seconds * SECOND
    sliding_windows = Windows(2 * lookback_seconds, slide_seconds=lookback_seconds)
    in_second_bucket = micros_between("window.start", "publish_time") >= lookback_micros
    stop_event = struct(*MESSAGE_ORDER, "passenger_count")
    watermark = Watermark(run, lookback_seconds)
    candidates = (
        watermark.on(valid_stops(run.messages()))
        .select(*DEDUPLICATED_STOPS.names, sliding_windows.of("publish_time"))
        .groupBy("ride_id", "ride_status", "window")
        .agg(
            F.min(when(in_second_bucket, stop_event)).alias("first"),
            F.max(when(~in_second_bucket, col("publish_time"))).alias("last_before"),
        )
    )
    gap_micros = micros_between("last_before", "first.publish_time")
    is_new = gap_micros.isNull() | (gap_micros > lookback_micros)
    deduplicated_df = candidates.filter(col("first").isNotNull() & is_new)
    output_df = deduplicated_df.select("ride_id", "ride_status", "first.*")
    watermark.execute(output_df, target.require().append_batch)


def run_history_dedup(
    run: StreamRun, target: Table, history: Table, windows: Windows = HOURLY
) -> None:
    """Append per-window counts of new rides and of messages for rides already in `history`.

    The stream is first aggregated to one row per window, status and ride. History is indexed once
    at startup and queried only when windows close.
    """
    run.checkpoint.pin(windows=windows)
    stops = valid_stops(run.messages()).select(*MESSAGE_ORDER, "ride_id", "ride_status")
    watermark = Watermark(run, windows.step_seconds)
    rides = (
        watermark.once(stops)
        .groupBy(windows.of("publish_time"), "ride_status", "ride_id")
        .agg(count("*").alias("messages"))
        .select(*window_bounds(), "ride_status", "ride_id", "messages")
    )
    with indexed_history(history.read()) as history_index:
        watermark.execute(
            rides, partial(_store_new_rides, target.require(), history_index)
        )


def count_new_rides(rides: DataFrame, history: RideHistory) -> DataFrame:
    """Aggregate `messages` per window, status and ride into `NEW_RIDE_COUNTS`. Null IDs match."""
    known_pairs = history.known_pairs(rides).withColumn("known", lit(True))
    is_new = col("known").isNull()
    return (
        rides.select("*", ride_status_key())
        .join(known_pairs, "pair", "left")
        .groupBy(*WINDOW_KEY)
        .agg(
            count_if(is_new).alias("count"),
            F.sum(when(is_new, 0).otherwise(col("messages"))).alias("seen_before"),
        )
    )


def dedup_lookback(
    spark: SparkSession,
    data_dir: str,
    lookback_seconds: int = _DEFAULT_LOOKBACK_SECONDS,
) -> DataFrame:
    """Return stop events deduplicated over a lookback period (three hours by default)."""
    run = create_replay_run(spark, data_dir)
    return replay(
        run, run_lookback_dedup, DEDUPLICATED_STOPS, lookback_seconds=lookback_seconds
    )


def dedup_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ride counts, excluding rides landed by earlier runs."""
    history = get_dataset_table(spark, data_dir, "filtered_records")
    return replay(
        create_replay_run(spark, data_dir),
        run_history_dedup,
        NEW_RIDE_COUNTS,
        history=history,
    )


def _store_new_rides(
    target: Table, history: RideHistory, batch: DataFrame, write_id: str
) -> None:
    with materialize_temporarily(target.spark, batch) as rides:
        if not rides.isEmpty():
            target.append(count_new_rides(rides, history), write_id)

"""Jobs that window by event time (the terminal's timestamp) instead of the broker's publish time.

Terminal clocks can run ahead or be reset by decades, so they must never drive a watermark: one
skewed clock would make all other messages late. These jobs keep one small state row per window
and status indefinitely, and upsert the output row whenever a message changes it.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from curbside.functions.numbers import total
from curbside.functions.times import SECOND, shift_time
from curbside.operators.copies import deduplicate_within_batches
from curbside.operators.parsing import valid_stops
from curbside.operators.windows import (
    HOURLY,
    MESSAGE_ORDER,
    Windows,
    when_pickup,
    window_bounds,
)
from curbside.schemas import LONG, STRING, TIME, WINDOW_KEY, columns
from curbside.sources.tables import Table
from curbside.sources.workspace import materialize_temporarily
from curbside.streaming.intake import deduplicate_by_message_id
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun

ON_TIME_COUNTS = columns(
    window_start=TIME,
    window_end=TIME,
    ride_status=STRING,
    count=LONG,
    late=LONG,
    sum_passengers=LONG,
)
REVISED_COUNTS = columns(
    window_start=TIME,
    window_end=TIME,
    ride_status=STRING,
    count=LONG,
    last_published=TIME,
)


def run_on_time_counts(
    run: StreamRun, target: Table, hold_seconds: int = 20, windows: Windows = HOURLY
) -> None:
    """Count the stops that were published before their window's end plus `hold_seconds`.

    Stops published later only increment `late`. Lateness depends on the message alone, so a
    window's count is final once the broker's clock has passed its deadline.
    """
    run.checkpoint.pin(windows=windows, hold_seconds=hold_seconds)
    stops_df = deduplicate_by_message_id(
        run, _read_windowed_stops(run, windows).drop("ride_id")
    )
    is_on_time = col("publish_time") < shift_time("window_end", hold_seconds * SECOND)
    counts_df = stops_df.groupBy(*WINDOW_KEY).agg(
        count_if(is_on_time).alias("count"),
        count_if(~is_on_time).alias("late"),
        when_pickup(total(when(is_on_time, col("passenger_count")))).alias(
            "sum_passengers"
        ),
    )
    run.execute(counts_df, partial(_upsert_counts, target.require()), mode="update")


def run_revised_counts(
    run: StreamRun, target: Table, windows: Windows = HOURLY
) -> None:
    """Maintain the distinct ride count of each window, accepting arbitrarily late messages.

    With no late-data cutoff, every ride stays in the on-disk state store indefinitely.
    """
    run.checkpoint.pin(windows=windows)
    # Streaming queries do not support distinct aggregations, so deduplicate rides and then count.
    # Publish times bypass deduplication, because a duplicate may still have the latest one.
    stops_df = _read_windowed_stops(run, windows)
    rides_df = stops_df.select(*WINDOW_KEY, "ride_id")
    distinct_rides_df = (
        deduplicate_within_batches(rides_df, rides_df.columns)
        .dropDuplicates()
        .select(*WINDOW_KEY)
    )
    counts_df = (
        distinct_rides_df.unionByName(
            stops_df.select(*WINDOW_KEY, "publish_time"), allowMissingColumns=True
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            count_if(col("publish_time").isNull()).alias("count"),
            F.max("publish_time").alias("last_published"),
        )
    )
    run.execute(counts_df, partial(_upsert_counts, target.require()), mode="update")


def event_time_counts(
    spark: SparkSession, data_dir: str, hold_seconds: int = 20
) -> DataFrame:
    """Return hourly stop and passenger counts by event time, with a short grace period for late data."""
    run = create_replay_run(spark, data_dir)
    return replay(run, run_on_time_counts, ON_TIME_COUNTS, hold_seconds=hold_seconds)


def stream_revised_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly distinct ride counts by event time, after all updates have been applied."""
    return replay(
        create_replay_run(spark, data_dir), run_revised_counts, REVISED_COUNTS
    )


def _read_windowed_stops(run: StreamRun, windows: Windows) -> DataFrame:
    return (
        valid_stops(run.messages())
        .select("*", windows.of("timestamp"))
        .select(
            *window_bounds(),
            "ride_status",
            *MESSAGE_ORDER,
            "ride_id",
            "passenger_count"
        )
    )


def _upsert_counts(target: Table, changed: DataFrame, _write_id: str) -> None:
    """Upsert the changed counts. Rows hold totals rather than increments, so the write is idempotent."""
    with materialize_temporarily(target.spark, changed) as updates_df:
        if not updates_df.isEmpty():
            target.upsert(updates_df, WINDOW_KEY)

"""Report messages of any status that are missed when windows fire with no allowed lateness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from curbside.functions.times import seconds_between
from curbside.operators.parsing import parse_and_validate
from curbside.operators.windows import Windows, aggregate_by_window
from curbside.schemas import (
    MISSED_WINDOW,
    STATUS_COUNTS,
    STRING,
    TIME,
    WINDOW_KEY,
    columns,
)
from curbside.sessions import cached
from curbside.sources.datasets import get_ordered_subscription
from curbside.sources.tables import Table
from curbside.streaming.closing import WindowCloser
from curbside.streaming.intake import take_messages
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun

_MESSAGES = columns(message_id=STRING, publish_time=TIME, ride_status=STRING)


def run_counts_at_window_close(
    run: StreamRun, target: Table, window_seconds: int = 3600
) -> None:
    """Append each window's message counts by status once, as of when the clock passed its end.

    Invalid messages are counted under a null status.
    """
    windows = Windows(window_seconds)

    def with_status(messages: DataFrame) -> DataFrame:
        status = when(col("reason").isNull(), col("ride_status"))
        return parse_and_validate(messages, ["ride_status"]).withColumn(
            "ride_status", status
        )

    def write_counts(messages: DataFrame, should_count: Column, write_id: str) -> None:
        grouping = {
            "time": "publish_time",
            "group": "ride_status",
            "label": "ride_status",
        }
        target.append(
            aggregate_by_window(messages, windows, counted=should_count, **grouping),
            write_id,
        )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            closer.advance(batch, write_id)

    target.require()
    closer = WindowCloser(
        run.checkpoint, windows, 0, _MESSAGES.names, write_counts, _stragglers(run)
    )
    take_messages(run, with_status, ["ride_status"], process_batch, with_beats=True)


def late_messages(run: StreamRun, fired_counts: DataFrame) -> DataFrame:
    """Return one row per message that was first delivered after its window closed.

    `seconds_late` is how far the event-time clock was past the window end, and `fired_count` is
    the count the window emitted for that status without the message. Late redeliveries of messages
    that were already counted are excluded, since no data was lost.
    """
    late_df = _stragglers(run).read()
    late_df = late_df.select(
        "message_id", "publish_time", *WINDOW_KEY, "clock_at_delivery"
    )
    join_conditions = [
        late_df[name].eqNullSafe(fired_counts[name]) for name in WINDOW_KEY
    ]
    return late_df.join(fired_counts, join_conditions, "left").select(
        late_df["*"],
        seconds_between(late_df["window_end"], "clock_at_delivery").alias(
            "seconds_late"
        ),
        coalesce("count", lit(0)).alias("fired_count"),
    )


def late_delivery_report(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 3600,
    subscription: str = "ride_messages",
) -> DataFrame:
    """Return the messages missed by windows with no allowed lateness.

    Arrival order follows the subscription's delivery log, or its row order if it has no log.
    """
    order = get_ordered_subscription(spark, data_dir, subscription).order
    run = create_replay_run(spark, data_dir, subscription, order)
    fired_counts = replay(
        run, run_counts_at_window_close, STATUS_COUNTS, window_seconds=window_seconds
    )
    return late_messages(run, fired_counts)


def _stragglers(run: StreamRun) -> Table:
    return run.checkpoint.table("stragglers", StructType([*_MESSAGES, *MISSED_WINDOW]))

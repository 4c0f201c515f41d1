"""Streaming job that maintains a table with the latest known state of every ride."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from curbside.operators.parsing import valid_messages
from curbside.operators.windows import MESSAGE_ORDER
from curbside.schemas import LONG, REQUIRED_FIELDS, STRING, TIME, columns
from curbside.sources.tables import Table
from curbside.sources.workspace import materialize_temporarily
from curbside.streaming.intake import take_messages
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun

RIDE_STATES = columns(
    ride_id=STRING,
    ride_status=STRING,
    timestamp=TIME,
    passenger_count=LONG,
    messages=LONG,
    publish_time=TIME,
    message_id=STRING,
)


def run_ride_states(run: StreamRun, target: Table) -> None:
    """Maintain one row per ride in `target`, with its latest message and message count.

    Ride state lives in the table, so the stream only tracks message ids. Rides are partitioned by
    the day of their latest message, so a batch rewrites only the partitions with active rides.
    """

    def parse_timestamped_messages(messages: DataFrame) -> DataFrame:
        return valid_messages(messages).filter(
            "ride_id IS NOT NULL AND timestamp IS NOT NULL"
        )

    take_messages(
        run,
        parse_timestamped_messages,
        REQUIRED_FIELDS,
        partial(update_states, target.require()),
    )


def update_states(states: Table, messages: DataFrame, write_id: str) -> None:
    """Upsert new messages into a `RIDE_STATES` table. Idempotent per `write_id`."""
    with materialize_temporarily(
        states.spark, _merge_states(messages.withColumn("messages", lit(1)))
    ) as updates_df:
        existing_df = states.read().join(updates_df, "ride_id", "left_semi")
        with materialize_temporarily(
            states.spark, _merge_states(existing_df.unionByName(updates_df))
        ) as merged_df:
            states.upsert(merged_df, ["ride_id"], write_id)


def stream_ride_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known state of every ride by event time (the terminal's timestamp)."""
    return replay(
        create_replay_run(spark, data_dir), run_ride_states, RIDE_STATES
    ).drop(*MESSAGE_ORDER)


def _merge_states(states: DataFrame) -> DataFrame:
    latest = F.max(
        struct("timestamp", *MESSAGE_ORDER, "ride_status", "passenger_count")
    )
    return (
        states.groupBy("ride_id")
        .agg(latest.alias("latest"), F.sum("messages").alias("messages"))
        .select("ride_id", "latest.*", "messages")
        .select(*RIDE_STATES.names)
    )

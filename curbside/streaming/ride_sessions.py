"""Sessionization of rides by inactivity gap, to detect offline terminals and rides that never ended."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, session_window

from curbside.operators.parsing import valid_messages
from curbside.schemas import DROPOFF, BOOLEAN, LONG, PICKUP, STRING, TIME, columns
from curbside.sources.tables import Table
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun
from curbside.streaming.watermarks import Watermark

RIDE_SESSIONS = columns(
    ride_id=STRING,
    first_published=TIME,
    last_published=TIME,
    messages=LONG,
    has_pickup=BOOLEAN,
    has_dropoff=BOOLEAN,
)


def run_sessions(run: StreamRun, target: Table, silence_seconds: int = 300) -> None:
    """Append one row per ride session, closing a session after a gap longer than `silence_seconds`."""
    run.checkpoint.pin(silence_seconds=silence_seconds)
    messages_df = valid_messages(run.messages(), ["ride_id", "ride_status"])
    watermark = Watermark(run)
    status = col("ride_status")
    sessions_df = (
        watermark.once(
            messages_df.filter("ride_id IS NOT NULL").drop("attributes", "data")
        )
        .groupBy(
            "ride_id", session_window("publish_time", f"{silence_seconds} seconds")
        )
        .agg(
            F.min("publish_time").alias("first_published"),
            F.max("publish_time").alias("last_published"),
            count("*").alias("messages"),
            bool_or(status.eqNullSafe(PICKUP)).alias("has_pickup"),
            bool_or(status.eqNullSafe(DROPOFF)).alias("has_dropoff"),
        )
    )
    watermark.execute(
        sessions_df.select(*RIDE_SESSIONS.names), target.require().append_batch
    )


def stream_ride_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's sessions, split at inactivity gaps of more than five minutes."""
    return replay(create_replay_run(spark, data_dir), run_sessions, RIDE_SESSIONS)

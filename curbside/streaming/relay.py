"""Pass-through jobs that forward every message on arrival, regardless of lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.operators.parsing import is_object, payload_bytes, parse_and_validate
from curbside.schemas import ENVELOPE, PAYLOAD
from curbside.sources.tables import Table
from curbside.streaming.intake import take_messages
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun

CAPTURE = StructType([ENVELOPE["message_id"], *PAYLOAD])


def run_capture(run: StreamRun, target: Table) -> None:
    """Append every JSON object payload as typed columns, even if some fields are missing."""

    def parse_json_objects(messages: DataFrame) -> DataFrame:
        return parse_and_validate(messages, PAYLOAD.names).filter(is_object())

    take_messages(run, parse_json_objects, PAYLOAD.names, target.require().append_batch)


def run_relay(run: StreamRun, target: Table) -> None:
    """Append the first delivery of each message, unparsed and unchanged.

    The target can itself be read as a subscription with exactly-once delivery.
    """
    take_messages(
        run, lambda messages: messages, ENVELOPE.names, target.require().append_batch
    )


def capture_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full, unfiltered feed as typed columns for exploration."""
    return replay(create_replay_run(spark, data_dir), run_capture, CAPTURE)


def drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription's deduplicated messages with the size of each forwarded payload."""
    relayed_df = replay(create_replay_run(spark, data_dir), run_relay, ENVELOPE)
    return relayed_df.select(
        "message_id", "publish_time", payload_bytes().alias("data_bytes")
    )

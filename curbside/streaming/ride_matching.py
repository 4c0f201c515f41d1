"""Streaming job that matches each pickup with its dropoff."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, struct, unix_micros, when

from curbside.functions.times import SECOND, micros_between
from curbside.operators.ordering import MIN, with_range_blocks, with_running_aggregates
from curbside.operators.parsing import valid_stops
from curbside.operators.windows import MESSAGE_ORDER
from curbside.schemas import DROPOFF, MAX_RIDE_SECONDS, PICKUP, STRING, TIME, columns
from curbside.sessions import cached
from curbside.sources.tables import Table
from curbside.sources.workspace import materialize_temporarily
from curbside.streaming.intake import take_messages
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun

COMPLETED_RIDES = columns(
    pickup_id=STRING,
    ride_id=STRING,
    pickup_published=TIME,
    dropoff_id=STRING,
    dropoff_published=TIME,
)

_STOPS = columns(
    message_id=STRING, publish_time=TIME, ride_id=STRING, ride_status=STRING
)


def run_ride_matching(
    run: StreamRun,
    target: Table,
    timeout_seconds: int = MAX_RIDE_SECONDS,
    confirm_seconds: int = 0,
) -> None:
    """Append each pickup once, with its ride's next dropoff or with nulls after the timeout.

    A match is written once stream time is `confirm_seconds` past its dropoff; an earlier dropoff
    arriving after that does not change it. Timeouts are extended by the run's allowed lateness.
    Any message or tick advances stream time, so pickups also time out while the source is idle.

    A stream-stream join would pair every pickup with every dropoff for a hot ride id. Instead,
    each micro-batch is combined with the pending stops and matched in publish order.
    """

    def parse_stops_with_ride_id(messages: DataFrame) -> DataFrame:
        return valid_stops(messages).filter("ride_id IS NOT NULL")

    run.checkpoint.pin(timeout_seconds=timeout_seconds)
    pending_table = run.checkpoint.table("waiting_stops", _STOPS)
    matcher = _RideMatcher(
        target.require(), pending_table, timeout_seconds, confirm_seconds, run.lateness
    )
    take_messages(
        run, parse_stops_with_ride_id, _STOPS.names, matcher.settle, with_beats=True
    )


def stream_completed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup with its dropoff, or with nulls if none followed within six hours."""
    run = create_replay_run(spark, data_dir)
    return replay(run, run_ride_matching, COMPLETED_RIDES, confirm_seconds=run.lateness)


@dataclass(frozen=True)
class _RideMatcher:
    """Matches pickups with dropoffs across micro-batches.

    The `waiting` table holds pending pickups, dropoffs that may still match, and the latest heartbeat.
    """

    target: Table
    waiting: Table
    timeout_seconds: int
    confirm_seconds: int
    lateness_seconds: int

    def settle(self, batch_df: DataFrame, write_id: str) -> None:
        """Append pickups that have a confirmed match or have timed out, and keep the rest pending."""
        stop_message_id = when(col("ride_status").isNotNull(), col("message_id")).alias(
            "message_id"
        )
        combined_df = batch_df.select(*_STOPS.names).union(self.waiting.read())
        # Collapse all heartbeats into one group, since only the latest publish time is needed.
        combined_df = combined_df.groupBy(stop_message_id, "ride_id", "ride_status")
        combined_df = combined_df.agg(F.max("publish_time").alias("publish_time"))
        with materialize_temporarily(self.target.spark, combined_df) as events_df:
            stream_time_micros = (
                events_df.agg(F.max(unix_micros("publish_time"))).first()[0] or 0
            )

            def has_elapsed(time_col: str, seconds: int) -> Column:
                return unix_micros(time_col) <= stream_time_micros - seconds * SECOND

            is_timed_out = has_elapsed(
                "publish_time", self.timeout_seconds + self.lateness_seconds
            )
            is_final = coalesce(
                has_elapsed("dropoff.publish_time", self.confirm_seconds), is_timed_out
            )
            is_expired = has_elapsed(
                "publish_time", max(self.confirm_seconds, self.lateness_seconds) + 1
            )
            recent_non_pickups_df = events_df.filter(
                ~col("ride_status").eqNullSafe(PICKUP) & ~is_expired
            )
            blocks_df = with_range_blocks(
                events_df.filter("ride_id IS NOT NULL"), _latest_first_order()
            )
            with cached(blocks_df), cached(
                _match_dropoffs(blocks_df, self.timeout_seconds)
            ) as pickups_df:
                self.target.append(
                    _to_completed_rides(pickups_df.filter(is_final)), write_id
                )
                pending_pickups_df = pickups_df.filter(~is_final).drop("dropoff")
                self.waiting.replace(
                    pending_pickups_df.unionByName(recent_non_pickups_df), write_id
                )


def _match_dropoffs(stops_df: DataFrame, timeout_seconds: int) -> DataFrame:
    """Return each pickup with its ride's next `dropoff` within the timeout, or null if there is none.

    `stops_df` must be persisted and come from `with_range_blocks` with `_latest_first_order`. In
    descending time order, the next dropoff is the running minimum of the dropoffs.
    """
    dropoff = when(col("ride_status") == DROPOFF, struct(*MESSAGE_ORDER))
    matched_df = with_running_aggregates(
        stops_df,
        MIN,
        {"dropoff": dropoff},
        keys=["ride_id"],
        order=_latest_first_order(),
    )
    is_within_timeout = (
        micros_between("publish_time", "dropoff.publish_time")
        <= timeout_seconds * SECOND
    )
    pickups_df = matched_df.filter(col("ride_status") == PICKUP)
    return pickups_df.withColumn("dropoff", when(is_within_timeout, col("dropoff")))


def _latest_first_order() -> list[Column | str]:
    """Return the sort keys: ride id, then descending publish time, with dropoffs before pickups on ties."""
    return ["ride_id", desc("publish_time"), col("ride_status") == PICKUP]


def _to_completed_rides(pickups_df: DataFrame) -> DataFrame:
    return pickups_df.select(
        "message_id",
        "ride_id",
        "publish_time",
        "dropoff.message_id",
        "dropoff.publish_time",
    ).toDF(*COMPLETED_RIDES.names)

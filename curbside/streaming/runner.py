"""Shared runner for streaming jobs: source setup, progress reporting and stop conditions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from datetime import UTC, datetime
from enum import Enum
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from curbside.functions.times import SECOND
from curbside.operators.arrivals import compute_safe_lateness
from curbside.schemas import ID_RETENTION_SECONDS, RETENTION_SECONDS
from curbside.sources.locations import RotatingFolders
from curbside.sources.shipping import distribute_package
from curbside.sources.subscriptions import Subscription
from curbside.streaming.checkpoints import Checkpoint, CheckpointError
from curbside.streaming.progress import ProgressLog, observe_deliveries
from curbside.streaming.settings import use_query_settings

_POLL_INTERVAL_SECONDS = 1
_MAX_RETAINED_TICKS = 100

# Writes one micro-batch. The second argument is the batch's write id, which is stable across retries.
BatchWriter = Callable[[DataFrame, str], None]


class StopCondition(Enum):
    """Determines when a run returns."""

    STOPPED = "stopped"
    """Consume the subscription until the application or the job's query is stopped."""

    CAUGHT_UP = "caught-up"
    """Process all currently available input. Open windows stay in the checkpoint for the next run."""

    END = "end"
    """Process all of a bounded input and close all windows. Nothing may be delivered afterwards."""


@dataclass(frozen=True)
class StreamRun:
    """One run of a job over a subscription. A run resumes from earlier runs with the same checkpoint.

    `lateness_seconds` is the allowed lateness for jobs that wait for late data: how far a delivery
    may lag behind the latest publish time of earlier batches. None derives it from the recorded files.

    `memory_seconds` is the message id retention period for jobs that accept arbitrarily late data.

    `purge_before`, if set, triggers a `purge` at the start of the run.

    With `wall_clock`, windows also close while the subscription is idle. Use it only for live
    sources, since all older messages then count as late.
    """

    spark: SparkSession
    subscription: Subscription
    checkpoint_dir: str
    until: StopCondition = StopCondition.STOPPED
    lateness_seconds: int | None = RETENTION_SECONDS
    memory_seconds: int = ID_RETENTION_SECONDS
    purge_before: datetime | None = None
    trigger_seconds: float = 0.1
    wall_clock: bool = False

    def __post_init__(self):
        if self.trigger_seconds < 0:
            raise ValueError("the time between triggers cannot be negative")
        if self.wall_clock and (
            self.until is not StopCondition.STOPPED or self.subscription.is_limited
        ):
            raise ValueError(
                "only an endless run without a batch limit can follow the wall clock"
            )

    @property
    def checkpoint(self) -> Checkpoint:
        """The checkpoint that stores the job's progress."""
        return Checkpoint(self.spark, self.checkpoint_dir)

    @cached_property
    def lateness(self) -> int:
        """The allowed lateness in seconds: `lateness_seconds` if set, otherwise derived from the input."""
        if self.lateness_seconds is None:
            return compute_safe_lateness(self.subscription.read(self.spark))
        return self.lateness_seconds

    def purge(self, before: datetime | None = None) -> None:
        """Advance the checkpoint past all messages published before the given time (default: now).

        Later runs skip those messages without parsing them, regardless of when they are delivered.
        """
        self.checkpoint.purge(before or datetime.now(UTC))

    def messages(self) -> DataFrame:
        """Return the subscription's delivery stream, excluding purged messages. Call once per run."""
        if self.purge_before is not None:
            self.purge(self.purge_before)
        return observe_deliveries(
            self.subscription.stream(self.spark, self.checkpoint.purged_before())
        )

    def ticks(self) -> DataFrame:
        """Return `publish_time` ticks that advance stream time without a message and mark the end of input."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        tick_time = timestamp_micros(col("value").cast("long"))
        return reader.text(str(self.checkpoint.tick_folder())).select(
            tick_time.alias("publish_time")
        )

    def execute(
        self,
        df: DataFrame,
        sink: BatchWriter,
        mode: str = "append",
        on_watermark: bool = False,
    ) -> None:
        """Write each micro-batch of `df` to `sink` until the run's stop condition is met.

        Set `on_watermark` for a query that emits when its watermark advances, even without new input.
        """
        if self.checkpoint.has_ended() and self.until is not StopCondition.END:
            raise CheckpointError(
                f"the stream of {self.checkpoint_dir} has ended for good"
            )
        progress_log = ProgressLog(self.checkpoint)
        tick_folders = RotatingFolders(_MAX_RETAINED_TICKS)
        query = self._start(df, sink, mode, on_watermark)
        with ThreadPoolExecutor(1) as pool:
            try:
                future = pool.submit(self._wait_for, query)
                while wait([future], _POLL_INTERVAL_SECONDS).not_done:
                    progress_log.update(query)
                    if self.wall_clock and (
                        caught_up_micros := _get_caught_up_micros(query)
                    ):
                        tick_folders.add(self.checkpoint.tick(caught_up_micros))
                progress_log.update(query)
                future.result()
            finally:
                query.stop()

    def _wait_for(self, query: StreamingQuery) -> None:
        if self.until is not StopCondition.END:
            query.awaitTermination()
            return
        _drain(query)
        self.checkpoint.mark_end()
        _drain(query)

    def _start(self, df: DataFrame, sink: BatchWriter, mode: str, on_watermark: bool):
        distribute_package(self.spark)
        checkpoint_location = self.checkpoint.query_folder()
        query_name = self.checkpoint.identity()
        writer = df.writeStream.queryName(query_name).outputMode(mode)
        writer = writer.option("checkpointLocation", str(checkpoint_location))
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: sink(batch_df, f"{query_name}-{batch_id}")
        )
        if self.until is StopCondition.CAUGHT_UP:
            writer = writer.trigger(availableNow=True)
        elif self.until is StopCondition.STOPPED:
            writer = writer.trigger(processingTime=f"{self.trigger_seconds:f} seconds")
        with use_query_settings(checkpoint_location, on_watermark):
            return writer.start()


def _drain(query: StreamingQuery) -> None:
    query.processAllAvailable()
    if not query.isActive:
        # Continuing would close windows before all of their input has been processed.
        raise CheckpointError("the job was stopped midway; run it again")


def _get_caught_up_micros(query: StreamingQuery) -> int | None:
    """Return a time in epoch microseconds up to which all deliveries are processed, or None if unknown.

    Each trigger consumes all available input, except the first, which may instead finish a batch
    from an earlier run.
    """
    recent_progress = query.recentProgress[1:]
    if not recent_progress:
        return None
    return (
        int(datetime.fromisoformat(recent_progress[-1].timestamp).timestamp()) * SECOND
    )

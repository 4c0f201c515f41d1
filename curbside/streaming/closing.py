"""Close windows as soon as the event-time clock passes their end, and retain late messages.

Spark's built-in windowing advances the watermark only between micro-batches and drops late rows
without identifying them. Here, each batch's messages are tagged with the event-time clock at
arrival and stored in the checkpoint as a segment. When a window closes, it is computed from its
segments in a single batch aggregation. Segments are compacted periodically to limit their number
per window, and deleted once their last window has closed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from curbside.functions.times import SECOND, floor_div
from curbside.operators.arrivals import with_delivery_clock
from curbside.operators.windows import Windows
from curbside.sources.locations import Location, OwnedFolder
from curbside.sources.tables import Table
from curbside.streaming.checkpoints import END_OF_STREAM_MICROS, Checkpoint

ROWS_PER_FILE = 100_000

# Tiered compaction: every 16th segment merges the previous 15, every 256th the previous 255, etc.
SEGMENTS_PER_MERGE = 16

# Large enough that only the end-of-stream tick, never a message, can close a window.
_UNBOUNDED_HOLD_MICROS = END_OF_STREAM_MICROS // 2

# Writes closed windows. Takes messages, a predicate on them and their `window`, and a write ID.
WindowWriter = Callable[[DataFrame, Column, str], None]


def partition_for_write(rows: DataFrame, count: int, scanned: int) -> DataFrame:
    """Use one partition per output file for `count` rows filtered from `scanned` cached rows.

    Coalescing avoids a shuffle but makes the write tasks perform the whole scan. It is the fastest
    option, but is used only when the scanned rows would fit in the output files.
    """
    num_files = max(math.ceil(count / ROWS_PER_FILE), 1)
    return (
        rows.coalesce(num_files)
        if scanned <= num_files * ROWS_PER_FILE
        else rows.repartition(num_files)
    )


def batch_stats_columns(is_beat: Column) -> list[Column]:
    """Return the aggregate expressions for the batch statistics `WindowCloser.advance` needs."""
    publish_micros = unix_micros("publish_time")
    non_heartbeat_micros = when(~is_beat, publish_micros)
    return [
        F.count("*").alias("size"),
        F.count(non_heartbeat_micros).alias("kept"),
        F.min(non_heartbeat_micros).alias("oldest"),
        F.max(publish_micros).alias("newest"),
    ]


@dataclass(frozen=True)
class _Segment:
    """One batch's buffered messages. The folder name also encodes the clock after that batch."""

    folder: Location
    number: int
    clock: int
    write_id: str

    @classmethod
    def at(cls, folder: Location) -> _Segment:
        number, clock, write_id = folder.name.split("_", 2)
        return cls(folder, int(number), int(clock), write_id)


class WindowCloser:
    """Closes each window once the latest publish time is `hold_seconds` past its end.

    If `hold_seconds` is None, windows stay open until the stream ends. A message that arrives
    after its window (or the earliest of its sliding windows) has closed is appended to `late`.
    """

    def __init__(
        self,
        checkpoint: Checkpoint,
        windows: Windows,
        hold_seconds: int | None,
        columns: Sequence[str],
        window_writer: WindowWriter,
        late: Table,
    ):
        checkpoint.pin(windows=windows, hold_seconds=hold_seconds)
        self._length = windows.seconds * SECOND
        self._step = windows.step_seconds * SECOND
        self._some_end = windows.offset_seconds * SECOND + self._length
        self._hold = (
            _UNBOUNDED_HOLD_MICROS if hold_seconds is None else hold_seconds * SECOND
        )
        self._columns = columns
        self._store = window_writer
        self._late = late
        self._folder = checkpoint.folder / "segments"
        self._segments: list[_Segment] = []
        for name in self._folder.names("[0-9]*"):
            self._add(_Segment.at(self._folder / name))

    def advance(
        self, batch: DataFrame, write_id: str, batch_stats: Sequence[Row] | None = None
    ) -> None:
        """Process a cached batch from `take_messages` with heartbeats, once per `write_id`.

        Callers that already group the batch can save a scan by passing each group's
        `batch_stats_columns` results as `batch_stats`.
        """
        if batch_stats is None:
            batch_stats = batch.agg(*batch_stats_columns(col("is_beat"))).collect()
        size = sum(group.size for group in batch_stats)
        count = sum(group.kept for group in batch_stats)
        last_segment = self._segments[-1] if self._segments else None
        if last_segment and last_segment.write_id == write_id:
            return
        number, prev_clock = (
            (last_segment.number + 1, last_segment.clock)
            if last_segment
            else (0, -END_OF_STREAM_MICROS)
        )
        clock = max(
            [
                prev_clock,
                *(group.newest for group in batch_stats if group.newest is not None),
            ]
        )
        prev_closed_end = self._last_closed_end(prev_clock)
        closed_end = self._last_closed_end(clock)
        may_be_late = any(
            group.oldest < closed_end for group in batch_stats if group.kept
        )
        segment_df = self._stamped(batch, prev_clock, count, size, may_be_late)
        staging_folder = self._folder.make_draft()

        def read_segments(
            segments: Sequence[_Segment], *extra_folders: Location
        ) -> DataFrame:
            paths = map(
                str, (*(segment.folder for segment in segments), *extra_folders)
            )
            return batch.sparkSession.read.schema(segment_df.schema).parquet(*paths)

        if count:
            segment_df.write.parquet(str(staging_folder), "append")
        if may_be_late:
            self._late.append(
                self._stragglers(read_segments([], staging_folder)), write_id
            )
        if closed_end > prev_closed_end and (may_be_late or last_segment):
            window_end = unix_micros("window.end")
            should_count = window_end.between(prev_closed_end + 1, closed_end) & (
                col("clock") < window_end + self._hold
            )
            self._store(
                read_segments(self._segments, staging_folder), should_count, write_id
            )
        if segments_to_merge := self._merged_into(number):
            read_segments(segments_to_merge).write.parquet(
                str(staging_folder), "append"
            )
        self._add(
            _Segment.at(staging_folder.publish_as(f"{number:012d}_{clock}_{write_id}"))
        )

    def _last_closed_end(self, clock: int) -> int:
        if self._hold == _UNBOUNDED_HOLD_MICROS and clock < END_OF_STREAM_MICROS:
            return -END_OF_STREAM_MICROS
        return clock - self._hold - (clock - self._hold - self._some_end) % self._step

    def _stamped(
        self, batch: DataFrame, before: int, count: int, size: int, may_be_late: bool
    ) -> DataFrame:
        """Add `clock` to each message. Order within a batch matters only near a window close."""
        if may_be_late and "arrival" in batch.columns:
            rows = with_delivery_clock(batch.filter("arrival IS NOT NULL")).filter(
                "NOT is_beat"
            )
            clock = greatest(unix_micros("clock"), lit(before))
        else:
            rows = partition_for_write(batch.filter("NOT is_beat"), count, size)
            clock = lit(before)
        return rows.select(*self._columns, clock.cast("long").alias("clock"))

    def _stragglers(self, segment_df: DataFrame) -> DataFrame:
        window_index = (
            floor_div(unix_micros("publish_time") - self._some_end, self._step) + 1
        )
        window_end = window_index * self._step + self._some_end
        return segment_df.filter(col("clock") >= window_end + self._hold).select(
            "*",
            timestamp_micros(window_end - self._length).alias("window_start"),
            timestamp_micros(window_end).alias("window_end"),
            timestamp_micros("clock").alias("clock_at_delivery"),
        )

    def _merged_into(self, number: int) -> list[_Segment]:
        span = 1
        while (number + 1) % (span * SEGMENTS_PER_MERGE) == 0:
            span *= SEGMENTS_PER_MERGE
        return [segment for segment in self._segments if segment.number > number - span]

    def _add(self, new_segment: _Segment) -> None:
        """Register a segment and evict compacted or expired ones, deleting those this run wrote."""
        earliest_open_start = (
            self._last_closed_end(new_segment.clock) + self._step - self._length
        )
        merged_segments = self._merged_into(new_segment.number)
        for segment in [
            seg
            for seg in self._segments
            if seg in merged_segments or seg.clock < earliest_open_start
        ]:
            self._segments.remove(segment)
            if isinstance(segment.folder, OwnedFolder):
                segment.folder.remove()
        self._segments.append(new_segment)

"""The main job: read one subscription, land stop events, and aggregate trips and passengers.

    subscription -> first deliveries -+-> filtered_records
                                      +-> rejected_messages, and a warning for each
                                      +-> open windows -> status_counts, passenger_counts,
                                                          dropped_duplicates, late_messages

The job is a single streaming query. Only stop events and rejects, about 1% of a real feed, are
parsed, tracked in state and stored; all other messages only advance the event-time clock. Each
batch is landed first, so landing never waits for a window to close.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count_if, when

from curbside.functions.times import format_utc_timestamp
from curbside.operators.parsing import stops_and_rejects
from curbside.operators.warnings import annotate_and_log_rejects
from curbside.operators.windows import HOURLY, Windows, aggregate_ride_totals
from curbside.schemas import PARSED_MESSAGES, PICKUP, REQUIRED_FIELDS, WINDOW_KEY
from curbside.sessions import cached
from curbside.sources.tables import Table
from curbside.sources.warehouse import Warehouse
from curbside.streaming.closing import (
    WindowCloser,
    batch_stats_columns,
    partition_for_write,
)
from curbside.streaming.intake import take_messages
from curbside.streaming.runner import StreamRun

log = logging.getLogger(__name__)

_VALIDATED_COLUMNS = (*REQUIRED_FIELDS, "reason", "data")


@dataclass(frozen=True)
class JobOptions:
    """Output and windowing options for the ride job.

    `deduplicate` counts each ride once per window and status, using its first message.
    `raw_messages` also lands every stop event, including duplicate rides.
    `close_after_seconds` is the allowed lateness after a window's end; None keeps windows open
    until the stream ends. Stop events that arrive after that go to `late_messages`.
    """

    windows: Windows = HOURLY
    deduplicate: bool = False
    raw_messages: bool = False
    close_after_seconds: int | None = 0

    def __post_init__(self):
        if (self.close_after_seconds or 0) < 0:
            raise ValueError("a window cannot close before its end")


DEFAULT_OPTIONS = JobOptions()


def run_ride_job(
    run: StreamRun, warehouse: Warehouse, options: JobOptions = DEFAULT_OPTIONS
) -> None:
    """Append each closed window to the warehouse once. The result tables must already exist."""
    warehouse.status_counts.require()
    warehouse.passenger_counts.require()
    records = warehouse.filtered_records.require() if options.raw_messages else None
    rejects = warehouse.rejected_messages.create().require()
    warehouse.dropped_duplicates.create().require()
    closer = WindowCloser(
        run.checkpoint,
        options.windows,
        options.close_after_seconds,
        PARSED_MESSAGES.names,
        partial(_store_windows, warehouse, options),
        warehouse.late_messages.create().require(),
    )

    def process_batch(batch: DataFrame, write_id: str) -> None:
        with cached(batch):
            batch_stats = _collect_stats_by_reason(batch)
            _store_messages(rejects, records, batch, batch_stats, write_id)
            closer.advance(
                batch.withColumn("is_beat", _is_heartbeat_or_reject()),
                write_id,
                batch_stats,
            )

    take_messages(
        run,
        partial(_validate_messages, mark_others="is_beat"),
        _VALIDATED_COLUMNS,
        process_batch,
        with_beats=True,
    )


def run_landing(run: StreamRun, warehouse: Warehouse) -> None:
    """Land stop events and store rejected messages, without window aggregation."""
    records = warehouse.filtered_records.require()
    rejects = warehouse.rejected_messages.create().require()
    take_messages(
        run,
        _validate_messages,
        _VALIDATED_COLUMNS,
        partial(_store_batch, rejects, records),
    )


def run_quarantine(run: StreamRun, target: Table) -> None:
    """Append every invalid message once, with its raw payload and rejection reason."""

    def select_invalid(messages: DataFrame) -> DataFrame:
        return _validate_messages(messages).filter("reason IS NOT NULL")

    take_messages(
        run,
        select_invalid,
        ("reason", "data"),
        partial(_store_batch, target.require(), None),
    )


def _validate_messages(
    messages: DataFrame, mark_others: str | None = None
) -> DataFrame:
    """Apply `stops_and_rejects`, keeping the raw payload only for invalid messages."""
    rejected_payload = when(col("reason").isNotNull(), col("data"))
    return stops_and_rejects(messages, mark_others).withColumn("data", rejected_payload)


def _is_heartbeat_or_reject() -> Column:
    return col("is_beat") | col("reason").isNotNull()


def _collect_stats_by_reason(batch: DataFrame) -> list[Row]:
    """Collect, in a single pass, the statistics needed to write a batch and close its windows."""
    message_count = count_if(~col("is_beat")).alias("messages")
    return (
        batch.groupBy("reason")
        .agg(message_count, *batch_stats_columns(_is_heartbeat_or_reject()))
        .collect()
    )


def _store_batch(
    rejects: Table, records: Table | None, batch: DataFrame, write_id: str
) -> None:
    with cached(batch):
        _store_messages(
            rejects, records, batch, _collect_stats_by_reason(batch), write_id
        )


def _store_messages(
    rejects: Table,
    records: Table | None,
    batch: DataFrame,
    batch_stats: list[Row],
    write_id: str,
) -> None:
    messages = batch.filter("NOT is_beat")
    counts_by_reason = {
        group.reason: group.messages for group in batch_stats if group.messages
    }
    batch_size = sum(group.size for group in batch_stats)
    stop_count = counts_by_reason.pop(None, 0)
    if records and stop_count:
        records.append(
            partition_for_write(
                messages.filter("reason IS NULL"), stop_count, batch_size
            ),
            write_id,
        )
    if counts_by_reason:
        invalid_df = messages.filter("reason IS NOT NULL")
        invalid_df = invalid_df.select("message_id", "publish_time", "reason", "data")
        rejects.append(
            annotate_and_log_rejects(
                partition_for_write(
                    invalid_df, sum(counts_by_reason.values()), batch_size
                )
            ),
            write_id,
        )
        log.warning(
            "rejected %s; see %s", dict(sorted(counts_by_reason.items())), rejects.name
        )


def _store_windows(
    warehouse: Warehouse,
    options: JobOptions,
    stops: DataFrame,
    counted: Column,
    write_id: str,
) -> None:
    totals = aggregate_ride_totals(
        stops, options.windows, deduplicate=options.deduplicate, counted=counted
    )
    with cached(
        totals.select(*WINDOW_KEY, "count", "duplicates", "sum_passengers")
    ) as totals:
        if not (row_count := totals.count()):
            return
        output_df = partition_for_write(totals, row_count, scanned=row_count)
        warehouse.status_counts.append(output_df, write_id)
        warehouse.passenger_counts.append(
            output_df.filter(col("ride_status") == PICKUP), write_id
        )
        warehouse.dropped_duplicates.append(output_df, write_id)
        if log.isEnabledFor(logging.INFO):
            summary_df = output_df.select(
                format_utc_timestamp("window_start"),
                "ride_status",
                "count",
                "duplicates",
            )
            for row in summary_df.orderBy(1, 2).toLocalIterator():
                log.info("window from %s, %s: counted %d, dropped %d duplicates", *row)

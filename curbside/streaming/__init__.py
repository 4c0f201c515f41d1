"""Structured Streaming jobs for the message feed.

Each `run_*` function is a deployable job that takes a `StreamRun` and its target tables. The
functions exported here are wrappers that take `(spark, data_dir)`, replay a recorded subscription
through the corresponding job and return its stored output.
"""

from curbside.streaming.late_deliveries import late_delivery_report
from curbside.streaming.relay import capture_all_fields, drop_redeliveries
from curbside.streaming.repeats import dedup_against_history, dedup_lookback
from curbside.streaming.ride_job_replays import (
    append_to_stored_counts,
    bad_message_warnings,
    hourly_passenger_counts,
    hourly_status_counts,
    land_filtered_records,
    named_tables_job,
    purged_start_job,
    quarantine_bad_messages,
    replay_test_subscription,
    ride_stream_job,
)
from curbside.streaming.ride_matching import stream_completed_rides
from curbside.streaming.ride_sessions import stream_ride_sessions
from curbside.streaming.ride_states import stream_ride_state
from curbside.streaming.source_time import event_time_counts, stream_revised_counts
from curbside.streaming.window_jobs import (
    approx_lag_percentiles,
    daily_totals_local,
    hourly_meter_totals,
    reject_rate_by_hour,
    stream_sliding_counts,
)

__all__ = [
    "append_to_stored_counts",
    "approx_lag_percentiles",
    "bad_message_warnings",
    "capture_all_fields",
    "daily_totals_local",
    "dedup_against_history",
    "dedup_lookback",
    "drop_redeliveries",
    "event_time_counts",
    "hourly_meter_totals",
    "hourly_passenger_counts",
    "hourly_status_counts",
    "land_filtered_records",
    "late_delivery_report",
    "named_tables_job",
    "purged_start_job",
    "quarantine_bad_messages",
    "reject_rate_by_hour",
    "replay_test_subscription",
    "ride_stream_job",
    "stream_completed_rides",
    "stream_revised_counts",
    "stream_ride_sessions",
    "stream_ride_state",
    "stream_sliding_counts",
]

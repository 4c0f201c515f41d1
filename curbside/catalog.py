"""Registry of queries and streaming jobs by name, used by the CLI and other tools."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from curbside import streaming
from curbside.plans import audits, feed, maintenance, models, rides
from curbside.schemas import ENVELOPE, REJECTED_MESSAGES, RIDE_TOTALS, STATUS_COUNTS
from curbside.streaming import (
    late_deliveries,
    relay,
    repeats,
    ride_job,
    ride_matching,
    ride_sessions,
    ride_states,
    source_time,
    window_jobs,
)

# Each query has the signature (spark, data_dir, **options).
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (streaming, feed, audits, maintenance, rides, models)
    for name in package.__all__
}

# Each job has the signature (run, target, **options) and is paired with its target table's schema.
STREAM_JOBS: dict[str, tuple[Callable[..., None], StructType]] = {
    "capture": (relay.run_capture, relay.CAPTURE),
    "relay": (relay.run_relay, ENVELOPE),
    "quarantine": (ride_job.run_quarantine, REJECTED_MESSAGES),
    "ride-totals": (window_jobs.run_ride_totals, RIDE_TOTALS),
    "field-totals": (window_jobs.run_field_totals, window_jobs.field_totals_schema()),
    "reject-rates": (window_jobs.run_reject_rates, window_jobs.REJECT_RATES),
    "lag-percentiles": (window_jobs.run_lag_percentiles, window_jobs.LAG_PERCENTILES),
    "on-time-counts": (source_time.run_on_time_counts, source_time.ON_TIME_COUNTS),
    "revised-counts": (source_time.run_revised_counts, source_time.REVISED_COUNTS),
    "punctual-counts": (late_deliveries.run_counts_at_window_close, STATUS_COUNTS),
    "lookback": (repeats.run_lookback_dedup, repeats.DEDUPLICATED_STOPS),
    "history-check": (repeats.run_history_dedup, repeats.NEW_RIDE_COUNTS),
    "sessions": (ride_sessions.run_sessions, ride_sessions.RIDE_SESSIONS),
    "ride-matching": (ride_matching.run_ride_matching, ride_matching.COMPLETED_RIDES),
    "ride-states": (ride_states.run_ride_states, ride_states.RIDE_STATES),
}

"""Audits of the ride job's output tables."""

from curbside.plans.audits.delays import backlog_by_minute, lag_distribution
from curbside.plans.audits.demand import (
    hourly_volume_anomalies,
    pickup_vs_dropoff_passengers,
    weekly_demand_profile,
)
from curbside.plans.audits.latest import (
    latest_passenger_counts,
    latest_records,
    latest_status_counts,
)
from curbside.plans.audits.records import (
    anomaly_report,
    duplicate_check,
    list_duplicates,
    passenger_total_between,
)
from curbside.plans.audits.stored import (
    reconcile_passenger_counts,
    reconcile_status_counts,
    stored_counts_rollup,
    stored_window_gaps,
)

__all__ = [
    "anomaly_report",
    "backlog_by_minute",
    "duplicate_check",
    "hourly_volume_anomalies",
    "lag_distribution",
    "latest_passenger_counts",
    "latest_records",
    "latest_status_counts",
    "list_duplicates",
    "passenger_total_between",
    "pickup_vs_dropoff_passengers",
    "reconcile_passenger_counts",
    "reconcile_status_counts",
    "stored_counts_rollup",
    "stored_window_gaps",
    "weekly_demand_profile",
]

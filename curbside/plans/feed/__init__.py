"""Reports on a recorded subscription's contents, rejected messages, duplicates and timing."""

from curbside.plans.feed.any_table import count_groups_any_table, total_field_any_table
from curbside.plans.feed.contents import (
    message_verdicts,
    parse_messages,
    payload_field_profile,
)
from curbside.plans.feed.deliveries import (
    delivery_delays,
    redelivery_causes,
    unacknowledged_by_minute,
)
from curbside.plans.feed.duplicates import (
    dedup_leakage,
    duplicate_sources,
    duplicates_dropped,
    history_precheck,
)
from curbside.plans.feed.rejects import rejects_by_reason, rejects_by_sender
from curbside.plans.feed.timing import (
    delivery_disorder,
    lateness_tradeoff,
    message_rates,
    window_clock_drift,
)

__all__ = [
    "count_groups_any_table",
    "dedup_leakage",
    "delivery_delays",
    "delivery_disorder",
    "duplicate_sources",
    "duplicates_dropped",
    "history_precheck",
    "lateness_tradeoff",
    "message_rates",
    "message_verdicts",
    "parse_messages",
    "payload_field_profile",
    "redelivery_causes",
    "rejects_by_reason",
    "rejects_by_sender",
    "total_field_any_table",
    "unacknowledged_by_minute",
    "window_clock_drift",
]

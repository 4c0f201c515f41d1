"""Batch jobs that repair, backfill, correct and compact the stored tables."""

from curbside.plans.maintenance.compaction import compact_filtered_records
from curbside.plans.maintenance.recount import repair_stored_counts
from curbside.plans.maintenance.recovery import recover_quarantined_messages

__all__ = [
    "compact_filtered_records",
    "recover_quarantined_messages",
    "repair_stored_counts",
]

"""Progress metrics published by a running job, derived from Spark's progress reports."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from curbside.sources.locations import RotatingFolders
from curbside.streaming.checkpoints import Checkpoint

log = logging.getLogger(__name__)

_OBSERVATION_NAME = "deliveries"
_REPORT_FILENAME = "report.json"
_MAX_RETAINED_REPORTS = 10


@dataclass(frozen=True)
class Progress:
    """A job's last committed `batch`, its throughput, and the total deliveries `handled`.

    `acknowledged_micros` is when the latest of those deliveries became available.
    """

    batch: int = -1
    handled: int = 0
    handled_per_second: float | None = None
    acknowledged_micros: int | None = None


def observe_deliveries(deliveries: DataFrame) -> DataFrame:
    """Attach observed metrics for the progress reports, then drop the `available` column."""
    latest_available = F.max(unix_micros("available")).alias("newest")
    return deliveries.observe(
        _OBSERVATION_NAME, count("*").alias("rows"), latest_available
    ).drop("available")


class ProgressLog:
    """Progress reports stored in a job's checkpoint, where any application can read them."""

    def __init__(self, checkpoint: Checkpoint):
        self._folder = checkpoint.folder / "progress"
        self._own_reports = RotatingFolders(_MAX_RETAINED_REPORTS)
        self.latest = Progress()
        if names := self._folder.names("[0-9]*"):
            self.latest = Progress(
                **json.loads((self._folder / names[-1] / _REPORT_FILENAME).read_line())
            )

    def update(self, query: StreamingQuery) -> None:
        """Record the batches that the query has committed since the last call."""
        last_report = query.lastProgress
        if (
            last_report is None
            or last_report.batchId - (not _is_batch_report(last_report))
            <= self.latest.batch
        ):
            return
        # Fetching all recent reports is slow, and usually only the last one is new.
        for report in (
            [last_report]
            if last_report.batchId == self.latest.batch + 1
            else query.recentProgress
        ):
            if report.batchId > self.latest.batch and _is_batch_report(report):
                self.latest = _after(self.latest, report)
                _warn_of_late_rows(report)
        report_folder = self._folder / f"{self.latest.batch:020d}"
        if self.latest.batch >= 0 and not report_folder.exists():
            staging_folder = self._folder.make_draft()
            (staging_folder / _REPORT_FILENAME).write_line(
                json.dumps(asdict(self.latest))
            )
            self._own_reports.add(staging_folder.publish_as(report_folder.name))


def _is_batch_report(report: StreamingQueryProgress) -> bool:
    """Return whether a batch actually ran. Idle queries also report, using the next batch ID."""
    return "addBatch" in report.durationMs


def _after(before: Progress, report: StreamingQueryProgress) -> Progress:
    row_count, latest_available = report.observedMetrics.get(
        _OBSERVATION_NAME, (0, None)
    )
    duration_seconds = max(report.durationMs["triggerExecution"], 1) / 1000
    timestamps = [
        ts for ts in (before.acknowledged_micros, latest_available) if ts is not None
    ]
    return Progress(
        report.batchId,
        before.handled + row_count,
        row_count / duration_seconds,
        max(timestamps, default=None),
    )


def _warn_of_late_rows(report: StreamingQueryProgress) -> None:
    if dropped_count := sum(
        state.numRowsDroppedByWatermark for state in report.stateOperators
    ):
        log.warning(
            "batch %d dropped at least %d rows of closed windows",
            report.batchId,
            dropped_count,
        )

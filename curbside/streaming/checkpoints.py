"""A job's checkpoint: the Spark streaming checkpoint plus job-specific state and metadata.

query/            streaming query offsets and state, read only by Spark
segments/         buffered messages for windows that are still open
tables/<name>/    state tables persisted across batches
facts/<name>/     metadata for later runs, each value stored as an empty folder's name
ticks/            timestamps that advance the event-time clock when no messages arrive
progress/         recent progress reports, for monitoring
"""

import uuid
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from curbside.sources.locations import Location, OwnedFolder
from curbside.sources.tables import Table

# Sentinel timestamp, roughly 30,000 years in the future.
END_OF_STREAM_MICROS = 10**18


class CheckpointError(RuntimeError):
    """Raised when a run cannot resume from its checkpoint."""


class Checkpoint:
    """The checkpoint folder shared by all runs of a job, used to resume after a restart."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Location(spark, path)

    def query_folder(self) -> Location:
        """Return the Spark checkpoint location for the job's streaming query."""
        if (self.folder / "queries").exists():
            raise CheckpointError(
                f"{self.folder} is of version 0.1; end that job and start anew"
            )
        return self.folder / "query"

    def table(self, name: str, schema: StructType) -> Table:
        """Return one of the job's state tables, creating it if needed."""
        return Table(self.folder.spark, self.folder / "tables" / name, schema).create()

    def identity(self) -> str:
        """Return a unique job ID that is stable across runs."""
        return self._first_value("identity", uuid.uuid4().hex)

    def pin(self, **options) -> None:
        """Record these options, or raise if an earlier run built its state with other values."""
        for name, value in options.items():
            pinned_value = self._first_value(name, repr(value))
            if pinned_value != repr(value):
                raise CheckpointError(
                    f"{self.folder} was started with {name}={pinned_value}"
                )

    def scans_beats_apart(self) -> bool:
        """Return whether an older release started the query with a separate heartbeat scan.

        Spark can only resume a query with the same number of scans and the same state layout.
        """
        default_mode = "apart" if self.query_folder().exists() else "marked"
        return self._first_value("beats", default_mode) == "apart"

    def purge(self, cutoff: datetime) -> None:
        """Record that all messages published before `cutoff` must be discarded."""
        if cutoff.tzinfo is None:
            raise ValueError(f"{cutoff} has no time zone")
        self._record("purged_before", cutoff.astimezone(UTC).isoformat())

    def purged_before(self) -> datetime | None:
        """Return the latest purge cutoff recorded by any run, or None."""
        return max(
            map(datetime.fromisoformat, self._values("purged_before")), default=None
        )

    def tick_folder(self) -> Location:
        """Return the folder of tick files, each holding one timestamp in epoch microseconds."""
        return (self.folder / "ticks").make_folder()

    def tick(self, micros: int) -> OwnedFolder:
        """Write a tick that advances the job's event-time clock to `micros` without a message."""
        folder = (self.tick_folder() / uuid.uuid4().hex).make_owned_folder()
        _write_atomically(str(micros), folder, "tick")
        return folder

    def has_ended(self) -> bool:
        """Return whether any run has marked the end of the stream."""
        return (self.tick_folder() / "end").exists()

    def mark_end(self) -> None:
        """Mark the end of the stream by writing a tick later than every window."""
        if not self.has_ended():
            _write_atomically(str(END_OF_STREAM_MICROS), self.tick_folder(), "end")

    def _values(self, key: str) -> list[str]:
        return [unquote(name) for name in (self.folder / "facts" / key).names()]

    def _record(self, key: str, value: str) -> None:
        (self.folder / "facts" / key / quote(value, safe="")).make_folder()

    def _first_value(self, key: str, default: str) -> str:
        """Return the stored value for `key`, or store and return `default` if there is none."""
        if stored_values := self._values(key):
            return stored_values[0]
        self._record(key, default)
        return default


def _write_atomically(line: str, folder: Location, name: str) -> None:
    """Write to a hidden file, then rename it: a stream reads each file once, even if incomplete."""
    temp_file = folder / f"_{uuid.uuid4().hex}"
    temp_file.write_line(line)
    temp_file.move_to(folder / name)

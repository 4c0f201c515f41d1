"""Output tables with idempotent writes, readable by any Parquet or SQL client.

A table's folder contains only current data, partitioned by UTC date as `day=<date>`. Existing
unpartitioned tables stay unpartitioned. Commit markers and superseded files are stored in the
sibling folder `_<name>.log`. Files from earlier runs are never deleted; the owner may expire them.
"""

from __future__ import annotations

import json
import secrets
import uuid
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_entries,
    map_from_entries,
    struct,
)
from pyspark.sql.types import MapType, StructType

from curbside.functions.times import utc_date
from curbside.schemas import DATE, PARTITION_SOURCE_COLUMNS, TIME
from curbside.sessions import cached
from curbside.sources.locations import Location, RotatingFolders
from curbside.sources.swaps import FolderSwapper

DAY_COLUMN = "day"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMPLETE_MARKER = "complete"

# Matches file names that Spark does not treat as hidden.
_DATA_FILE_GLOB = "[!_.]*"

# Streams run for months, so they clean up their own commit markers. Only the latest write can be
# retried, so this limit leaves a wide margin.
_MAX_RETAINED_COMMIT_MARKERS = 100


class TableError(RuntimeError):
    """Raised when a table is missing, has an unexpected schema, or is modified concurrently."""


class Table:
    """A Parquet folder with a declared schema. Concurrent writes are supported only for appends."""

    def __init__(self, spark: SparkSession, path: str | Location, schema: StructType):
        self.spark = spark
        self.name = str(path)
        self.schema = schema
        timestamp_columns = {field.name for field in schema if field.dataType == TIME}
        self.day_source = next(
            (name for name in PARTITION_SOURCE_COLUMNS if name in timestamp_columns),
            None,
        )
        self._own_receipts = RotatingFolders(_MAX_RETAINED_COMMIT_MARKERS)

    @cached_property
    def location(self) -> Location:
        """The table's storage location."""
        return Location(self.spark, self.name)

    def create(self) -> Table:
        """Create an empty table if it does not exist. Writes never create it implicitly."""
        self._swaps.finish()
        self.location.make_folder()
        return self

    def require(self) -> Table:
        """Raise `TableError` unless the table exists and matches the declared schema."""
        self._open()
        if stored_schema := self._stored_schema():
            self._require_columns(
                StructType([f for f in stored_schema if f.name != DAY_COLUMN]), "stored"
            )
        return self

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._scan().select(*self.schema.names)

    def read_with_day(self) -> DataFrame:
        """Read the table with the `day` column, which can be filtered on for partition pruning."""
        day = (
            col(DAY_COLUMN)
            if self._by_day
            else utc_date(self.day_source).alias(DAY_COLUMN)
        )
        return self._scan().select(*self.schema.names, day)

    def append(self, rows: DataFrame, write_id: str) -> None:
        """Append `rows`, projected to the table's schema. Idempotent per `write_id`.

        Files are written by Spark's committer and prefixed with `write_id`, so a retry can find
        the rows from a partial commit and append only the missing ones.
        """
        self._open()
        rows = self._own_columns(rows)
        commit_marker = self._receipts / write_id
        if self._has_appended(write_id):
            return
        if commit_marker.exists():
            is_already_written = col("_metadata.file_name").startswith(
                _file_prefix(write_id)
            )
            rows = _except_all(
                rows, self._scan().filter(is_already_written).select(*rows.columns)
            )
        else:
            self._own_receipts.add(commit_marker.make_owned_folder())
        if self._by_day:
            self._commit(rows, write_id)
        else:
            # Spark writes a file even for zero rows, so an idle stream would pile up empty files.
            with cached(rows):
                if rows.count():
                    self._commit(rows, write_id)
        (commit_marker / _COMPLETE_MARKER).make_folder()

    def append_batch(self, batch_df: DataFrame, write_id: str) -> None:
        """Append a micro-batch that no other action evaluates.

        Streaming state only advances when the batch is evaluated, so retries evaluate it too.
        """
        if self._has_appended(write_id):
            batch_df.write.save(format="noop", mode="append")
        self.append(batch_df, write_id)

    def fill(self, rows: DataFrame) -> None:
        """Seed a new table with the rows of another. Repeated calls are no-ops."""
        self.append(self._rebalanced(rows), "first-rows")

    def replace(self, rows: DataFrame, write_id: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be read from it. Idempotent per `write_id`."""
        self._open()
        self._swap_in(self._own_columns(rows), None, write_id)

    def upsert(
        self, rows: DataFrame, keys: Sequence[Column | str], write_id: str | None = None
    ) -> None:
        """Upsert `rows`, matching on `keys`. Note that `rows` is evaluated multiple times."""
        rows = self._own_columns(rows)
        self._rewrite_days(rows, rows, keys, write_id)

    def delete(self, rows: DataFrame, keys: Sequence[Column | str]) -> None:
        """Delete the stored rows that match any of `rows` on `keys`."""
        self._rewrite_days(self.read().limit(0), rows, keys, None)

    def _has_appended(self, write_id: str) -> bool:
        return (self._receipts / write_id / _COMPLETE_MARKER).exists()

    def _rewrite_days(
        self, inserts: DataFrame, deletes: DataFrame, keys, write_id: str | None
    ):
        """Rewrite only the day partitions affected by the inserts or deletes."""
        self._open()
        join_key = struct(*keys).alias("_key")
        deletes, days = deletes.select(join_key), None
        existing = (self.read_with_day() if self._by_day else self.read()).select(
            "*", join_key
        )
        if self._by_day:
            matched_days = existing.join(deletes, "_key", "left_semi").select(
                DAY_COLUMN
            )
            affected_days = matched_days.union(
                self._laid_out(inserts).select(DAY_COLUMN)
            ).distinct()
            days = [
                day
                for (day,) in affected_days.select(
                    col(DAY_COLUMN).cast("string")
                ).collect()
            ]
            is_affected = (
                col(DAY_COLUMN).cast("string").isin([day for day in days if day])
            )
            existing = existing.filter(coalesce(is_affected, lit(None in days)))
        unchanged = existing.join(deletes, "_key", "left_anti").select(
            *self.schema.names
        )
        self._swap_in(inserts.union(unchanged), days, write_id)

    def _swap_in(
        self, rows: DataFrame, days: Sequence[str | None] | None, write_id: str | None
    ):
        def write_to_staging(folder: Location) -> None:
            prior_appends = self._receipts.names()
            self._rebalanced(rows).write.parquet(
                str(folder), partitionBy=[DAY_COLUMN] * self._by_day
            )
            if self._receipts.names() != prior_appends:
                raise TableError(
                    f"table {self.name} was appended to meanwhile; it is not replaced"
                )

        partitions = (
            None
            if days is None
            else [f"{DAY_COLUMN}={day or _NULL_PARTITION}" for day in days]
        )
        self._swaps.swap(write_to_staging, partitions, write_id or uuid.uuid4().hex)

    def _commit(self, rows: DataFrame, write_id: str) -> None:
        """Append using a separate committer attempt folder to isolate concurrent writers.

        A failed writer still deletes every attempt folder. A sentinel folder detects that case.
        """
        attempt_id = secrets.randbelow(2**31)
        temp_folder = self.location / "_temporary"
        options = {
            "mapreduce.output.basename": _file_prefix(write_id),
            "mapreduce.job.application.attempt.id": str(attempt_id),
            "mapreduce.fileoutputcommitter.cleanup.skipped": "true",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        }
        with ExitStack() as cleanup:
            sentinel = (temp_folder / f"{attempt_id}-witness").make_owned_folder()
            cleanup.callback(sentinel.remove)
            cleanup.callback((temp_folder / str(attempt_id)).make_owned_folder().remove)
            self._insert(self._laid_out(rows), options)
            if not sentinel.exists():
                raise TableError(
                    f"another write to {self.name} failed meanwhile; repeat this one"
                )

    def _insert(self, rows: DataFrame, options: Mapping[str, str]) -> None:
        writer = rows.write.options(**options)
        writer.parquet(str(self.location), "append", [DAY_COLUMN] * self._by_day)

    def _scan(self) -> DataFrame:
        schema_with_day = StructType([*self.schema]).add(DAY_COLUMN, DATE)
        return self.spark.read.schema(schema_with_day).parquet(self.name)

    def _stored_schema(self) -> StructType | None:
        has_files = self.location.holds(
            f"{DAY_COLUMN}=*/{_DATA_FILE_GLOB}" if self._by_day else _DATA_FILE_GLOB
        )
        return self.spark.read.parquet(self.name).schema if has_files else None

    def _files_changed(self) -> None:
        """Do nothing, as path-based tables have no cached file listing to refresh."""

    @property
    def _by_day(self) -> bool:
        has_match = self.location.holds
        return self.day_source is not None and (
            has_match(f"{DAY_COLUMN}=*") or not has_match(_DATA_FILE_GLOB)
        )

    @cached_property
    def _receipts(self) -> Location:
        return self.location.sibling(f"_{self.location.name}.log") / "appends"

    @cached_property
    def _swaps(self) -> FolderSwapper:
        return FolderSwapper(
            self.location, self._receipts.sibling("swaps"), self._files_changed
        )

    def _open(self) -> None:
        self._swaps.finish()
        if not self.location.exists():
            raise TableError(f"table {self.name} does not exist; create it first")
        if self.location.is_file():
            raise TableError(
                f"{self.name} is a single file, which cannot be written to"
            )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn(DAY_COLUMN, utc_date(self.day_source))
            if self._by_day
            else rows
        )

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by day, so small partitions get one file and skewed ones span many tasks."""
        return (
            self._laid_out(rows).hint("rebalance", DAY_COLUMN) if self._by_day else rows
        )

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        rows = rows.select(
            *(name for name in self.schema.names if name in rows.columns)
        )
        self._require_columns(rows.schema, "written")
        return rows

    def _require_columns(self, actual_schema: StructType, label: str) -> None:
        if _column_types(actual_schema) != _column_types(self.schema):
            raise TableError(
                f"table {self.name} is declared as {self.schema.simpleString()}, "
                f"but the {label} rows are {actual_schema.simpleString()}"
            )


class CatalogTable(Table):
    """A Parquet table in the session catalog, either unpartitioned or partitioned by `day`."""

    @cached_property
    def location(self) -> Location:
        """The storage location registered in the catalog."""
        return Location(self.spark, self._description["location"])

    def create(self) -> Table:
        """Create an empty table if it does not exist. Writes never create it implicitly."""
        partition_clause = (
            f"PARTITIONED BY ({DAY_COLUMN} DATE)" if self.day_source else ""
        )
        definition = f"({self.schema.toDDL()}) USING parquet {partition_clause}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._quoted_name} {definition}")
        return self

    def _insert(self, rows: DataFrame, options: Mapping[str, str]) -> None:
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in options.items()
        )
        target = f"{self._quoted_name} WITH ({options_sql})"
        rows.sparkSession.sql(
            f"INSERT INTO {target} BY NAME SELECT * FROM {{rows}}", rows=rows
        )
        self.spark.catalog.refreshTable(self._quoted_name)

    def _scan(self) -> DataFrame:
        return self.spark.table(self._quoted_name)

    def _stored_schema(self) -> StructType:
        return self._scan().schema

    def _files_changed(self) -> None:
        if self._by_day:
            self.spark.sql(f"REPAIR TABLE {self._quoted_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(self._quoted_name)

    @property
    def _by_day(self) -> bool:
        return self._description.get("partition_columns") == [DAY_COLUMN]

    @property
    def _quoted_name(self) -> str:
        return ".".join(f"`{part}`" for part in self.name.replace("`", "``").split("."))

    @cached_property
    def _description(self) -> dict:
        if not self.spark.catalog.tableExists(self._quoted_name):
            raise TableError(f"table {self.name} does not exist; create it first")
        (metadata_json,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self._quoted_name} AS JSON"
        ).first()
        metadata = json.loads(metadata_json)
        is_parquet = metadata.get("provider", "").lower() == "parquet"
        if not is_parquet or metadata.get("partition_columns", [DAY_COLUMN]) != [
            DAY_COLUMN
        ]:
            raise TableError(
                f"table {self.name} must use Parquet, with no partitions but {DAY_COLUMN}"
            )
        return metadata


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _file_prefix(write_id: str) -> str:
    return f"{write_id}.part"


def _except_all(rows: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Apply `exceptAll` with support for map columns, which Spark cannot compare directly."""
    map_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, MapType)
    ]
    as_entries = {name: map_entries(name) for name in map_columns}
    difference = rows.withColumns(as_entries).exceptAll(
        other_rows.withColumns(as_entries)
    )
    return difference.withColumns(
        {name: map_from_entries(name) for name in map_columns}
    )

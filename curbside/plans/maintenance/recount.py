"""Repair and backfill jobs that recompute whole hours of the aggregate tables.

Both rewrite only the affected daily partitions, and can be stopped and rerun at any point. Pause
the ride job while they run: a rewrite aborts if there is a concurrent append to the table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.functions.times import HOUR, floor_time
from curbside.operators.parsing import valid_stops
from curbside.operators.windows import (
    HOURLY,
    aggregate_ride_totals,
    aggregate_by_window,
)
from curbside.schemas import PICKUP
from curbside.sources.archive import read_archive
from curbside.sources.datasets import read_dataset
from curbside.sources.tables import Table
from curbside.sources.warehouse import Warehouse
from curbside.sources.workspace import materialize_temporarily


def repair_counts(status_counts: Table, records: DataFrame) -> None:
    """Count distinct rides in `records` per event-time hour and status, and upsert the counts."""
    status_counts.require()
    counts = aggregate_by_window(
        records,
        HOURLY,
        time="timestamp",
        group="ride_status",
        label="ride_status",
        once_per="ride_id",
    )
    with materialize_temporarily(
        status_counts.spark, counts.select(*status_counts.schema.names)
    ) as hourly_rows:
        upsert_hourly_rows(status_counts, hourly_rows)


def backfill_archive(
    spark: SparkSession, archive_dir: str, warehouse: Warehouse
) -> None:
    """Backfill hourly ride and passenger counts from a directory of JSON Lines payloads.

    Lines are validated like live messages. They have no publish time, so windows use event time.
    Ties between a ride's rows with the same timestamp are broken by lowest passenger count.
    """
    warehouse.status_counts.require()
    warehouse.passenger_counts.require()
    sort_cols = ["timestamp", col("passenger_count").isNull(), "passenger_count"]
    stops = valid_stops(read_archive(spark, archive_dir))
    totals = aggregate_ride_totals(stops, time="timestamp", first_by=sort_cols)
    with materialize_temporarily(spark, totals) as hourly_rows:
        upsert_hourly_rows(warehouse.status_counts, hourly_rows)
        upsert_hourly_rows(
            warehouse.passenger_counts, hourly_rows.filter(col("ride_status") == PICKUP)
        )


def upsert_hourly_rows(table: Table, hourly_rows: DataFrame) -> None:
    """Upsert hourly rows. Each replaces all windows of the same status that start in its hour."""
    merge_keys = [floor_time("window_start", HOUR)]
    if "ride_status" in table.schema.names:
        merge_keys.append(col("ride_status"))
    table.upsert(hourly_rows, merge_keys)


def repair_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the repair on a scratch copy of the stored status counts and return the result."""
    scratch_table = Warehouse.scratch(spark).status_counts
    scratch_table.fill(read_dataset(spark, data_dir, "status_counts"))
    repair_counts(scratch_table, read_dataset(spark, data_dir, "filtered_records"))
    return scratch_table.read()

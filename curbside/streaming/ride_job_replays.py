"""Replays of the ride job on recorded subscriptions, using scratch storage and no late-data cutoff."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.parsing import payload_bytes
from curbside.operators.windows import Windows
from curbside.schemas import ERROR_DETAILS, WINDOW_KEY
from curbside.sources.datasets import read_dataset
from curbside.sources.warehouse import RESULT_TABLES, Warehouse
from curbside.sources.workspace import create_scratch_folder
from curbside.streaming.replays import create_replay_run
from curbside.streaming.ride_job import (
    JobOptions,
    run_landing,
    run_quarantine,
    run_ride_job,
)
from curbside.streaming.runner import StreamRun

_STORED_BY_DAY_SQL = """
SELECT target, ride_status,
    date_from_unix_date(CAST(floor(unix_seconds(instant) / 86400) AS INT)) AS day,
    count(*) AS stored_rows,
    try_cast(coalesce(sum(CAST(amount AS DECIMAL(38, 0))), 0) AS BIGINT) AS total
FROM (
    SELECT 'filtered_records', ride_status, timestamp, passenger_count FROM {filtered_records}
    UNION ALL
    SELECT 'status_counts', ride_status, window_start, count FROM {status_counts}
    UNION ALL
    SELECT 'passenger_counts', 'pickup', window_start, sum_passengers FROM {passenger_counts}
) AS stored (target, ride_status, instant, amount)
GROUP BY ALL
"""


def replay_ride_job(
    run: StreamRun, warehouse: Warehouse | None = None, **options
) -> Warehouse:
    """Run the job with the given `JobOptions`, keeping windows open until the end, and return its warehouse."""
    warehouse = warehouse or Warehouse.scratch(run.spark)
    run_ride_job(run, warehouse, JobOptions(close_after_seconds=None, **options))
    return warehouse


def ride_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly ride and passenger totals written by the full job, deduplicated by ride."""
    run = create_replay_run(spark, data_dir)
    return replay_ride_job(run, deduplicate=True, raw_messages=True).stored_totals()


def purged_start_job(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 9, 3, 0, 30, tzinfo=UTC),
) -> DataFrame:
    """Return per-minute ride and passenger totals for a job that purges its backlog on startup."""
    run = create_replay_run(spark, data_dir, purge_before=start)
    warehouse = replay_ride_job(
        run, windows=Windows(60), deduplicate=True, raw_messages=True
    )
    return warehouse.stored_totals()


def hourly_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly pickup and dropoff message counts, using the default job options."""
    return replay_ride_job(create_replay_run(spark, data_dir)).status_counts.read()


def hourly_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of passengers picked up per hour, using the default job options."""
    return replay_ride_job(create_replay_run(spark, data_dir)).passenger_counts.read()


def replay_test_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute totals and dropped duplicate counts for the manually published test messages."""
    run = create_replay_run(spark, data_dir, "test_messages")
    warehouse = replay_ride_job(run, windows=Windows(60), deduplicate=True)
    return (
        warehouse.stored_totals()
        .join(warehouse.dropped_duplicates.read(), WINDOW_KEY)
        .select(*WINDOW_KEY, "count", "duplicates", "sum_passengers")
    )


def bad_message_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload, rejection reason, error and error location for each invalid test message."""
    rejected_df = replay_ride_job(
        create_replay_run(spark, data_dir, "test_messages")
    ).rejected_messages.read()
    return rejected_df.select(
        "message_id", F.hex("data").alias("payload_hex"), "reason", *ERROR_DETAILS.names
    )


def append_to_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a run's hourly counts to a copy of the existing status counts and return the result."""
    warehouse = Warehouse.scratch(spark)
    warehouse.status_counts.fill(read_dataset(spark, data_dir, "status_counts"))
    return replay_ride_job(
        create_replay_run(spark, data_dir), warehouse
    ).status_counts.read()


def named_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job on catalog copies of the three result tables, then query daily row counts and totals in SQL.

    The copies are created in a new database in the session catalog, backed by scratch storage.
    """
    folder = create_scratch_folder(spark, "database")
    database = f"rides_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}", folder=folder.qualified()
    )
    qualified_names = {table: f"{database}.{table}" for table in RESULT_TABLES}
    warehouse = Warehouse(spark, str(folder), qualified_names).create()
    for table in RESULT_TABLES:
        getattr(warehouse, table).fill(read_dataset(spark, data_dir, table))

    replay_ride_job(create_replay_run(spark, data_dir), warehouse, raw_messages=True)
    return spark.sql(_STORED_BY_DAY_SQL.format_map(qualified_names))


def land_filtered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pickup and dropoff in the stream with its ingestion time."""
    warehouse = Warehouse.scratch(spark)
    run_landing(create_replay_run(spark, data_dir), warehouse)
    return warehouse.filtered_records.read()


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid message in the stream with its rejection reason and stored payload size."""
    quarantine_table = Warehouse.scratch(spark).rejected_messages
    run_quarantine(create_replay_run(spark, data_dir), quarantine_table)
    payload_size = payload_bytes().alias("data_bytes")
    return quarantine_table.read().select(
        "message_id", "publish_time", "reason", payload_size
    )

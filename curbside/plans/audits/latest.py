"""The latest rows of each table, sorted on every column so that results are deterministic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from curbside.sources.datasets import read_dataset


def latest_passenger_counts(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Return the most recent stored passenger totals."""
    sort_cols = map(desc, ["window_end", "window_start", "sum_passengers"])
    return (
        read_dataset(spark, data_dir, "passenger_counts")
        .orderBy(*sort_cols)
        .limit(rows)
    )


def latest_status_counts(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Return the most recent stored status counts."""
    sort_cols = map(desc, ["window_end", "window_start", "count"])
    return (
        read_dataset(spark, data_dir, "status_counts")
        .orderBy(*sort_cols, "ride_status")
        .limit(rows)
    )


def latest_records(spark: SparkSession, data_dir: str, rows: int = 100) -> DataFrame:
    """Return the most recently ingested pickups and dropoffs."""
    sort_cols = map(desc_nulls_last, ["processed", "timestamp"])
    tiebreakers = map(asc_nulls_last, ["ride_id", "ride_status", "passenger_count"])
    return (
        read_dataset(spark, data_dir, "filtered_records")
        .orderBy(*sort_cols, *tiebreakers)
        .limit(rows)
    )

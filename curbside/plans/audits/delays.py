"""Ingestion lag and backlog, reconstructed from the ingested records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from curbside.functions.numbers import try_narrow_to_long
from curbside.functions.times import SECOND, micros_between, seconds_between, utc_date
from curbside.operators.intervals import active_intervals_by_minute
from curbside.operators.ranks import compute_order_statistics, percentile_rank
from curbside.schemas import RETENTION_SECONDS
from curbside.sources.datasets import read_dataset

_LAG_PERCENTILES = {"min_lag": 0, "p50": 50, "p90": 90, "p99": 99, "max_lag": 100}


def lag_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of event-to-ingestion lag, in seconds, per UTC processing day."""
    lags = (
        read_dataset(spark, data_dir, "filtered_records")
        .filter("timestamp IS NOT NULL")
        .select(utc_date("processed"), micros_between("timestamp", "processed"))
        .toDF("day", "lag")
    )
    lag = col("lag")
    daily_stats = compute_order_statistics(
        lags,
        ["day"],
        "lag",
        ranks={
            name: percentile_rank(percent) for name, percent in _LAG_PERCENTILES.items()
        },
        sums={"under_1s": (lag < SECOND).cast("int"), "all_lags": lag},
    )
    return daily_stats.select(
        "day",
        col("size").alias("records"),
        try_narrow_to_long("under_1s").alias("under_1s"),
        *((col(name) / SECOND).alias(name) for name in _LAG_PERCENTILES),
        (col("all_lags").cast("double") / col("size") / SECOND).alias("mean_lag"),
    )


def backlog_by_minute(
    spark: SparkSession, data_dir: str, retention_seconds: int = RETENTION_SECONDS
) -> DataFrame:
    """Report the count and maximum age of stops sent but not yet ingested at each minute boundary.

    Records whose lag exceeds the subscription's retention period are excluded as clock errors.
    """
    records = read_dataset(spark, data_dir, "filtered_records")
    within_retention = records.filter(
        seconds_between("timestamp", "processed") <= retention_seconds
    )
    return active_intervals_by_minute(
        within_retention, "timestamp", "processed", lit(1)
    ).select(
        "at_time",
        col("spans").alias("waiting"),
        seconds_between("earliest", "at_time").alias("oldest_age_seconds"),
    )

"""Hourly demand patterns in the ingested records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median, when

from curbside.functions.numbers import try_narrow_to_long, wide_sum
from curbside.functions.times import (
    DAY,
    HOUR,
    demand_slot,
    floor_time,
    local_hour,
    local_weekday,
    period_index,
)
from curbside.operators.ordering import SUM, with_running_aggregates
from curbside.operators.parsing import is_stop
from curbside.operators.windows import count_rows_per_hour
from curbside.schemas import DROPOFF, PICKUP
from curbside.sources.datasets import read_dataset

# An hour is anomalous if it differs from its baseline by this factor plus this many rows.
_ANOMALY_FACTOR = 2
_ANOMALY_MARGIN = 10


def pickup_vs_dropoff_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly passenger totals at pickup and dropoff, including the running difference."""

    def sum_passengers(status: str) -> Column:
        return wide_sum(when(col("ride_status") == status, col("passenger_count")))

    hourly_totals = (
        read_dataset(spark, data_dir, "filtered_records")
        .filter(is_stop() & col("timestamp").isNotNull())
        .groupBy(floor_time("timestamp", HOUR).alias("window_start"))
        .agg(
            sum_passengers(PICKUP).alias("at_pickup"),
            sum_passengers(DROPOFF).alias("at_dropoff"),
        )
        .withColumn("difference", col("at_pickup") - col("at_dropoff"))
    )
    hourly_totals = with_running_aggregates(
        hourly_totals,
        SUM,
        {"running_difference": col("difference")},
        order=["window_start"],
        block=period_index("window_start", 7 * DAY),
    )
    metric_cols = ("at_pickup", "at_dropoff", "difference", "running_difference")
    return hourly_totals.select(
        "window_start", *(try_narrow_to_long(name).alias(name) for name in metric_cols)
    )


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and peak trip counts for each local weekday and hour of the day."""
    hourly_trips = (
        read_dataset(spark, data_dir, "filtered_records")
        .filter((col("ride_status") == PICKUP) & col("timestamp").isNotNull())
        .select(floor_time("timestamp", HOUR).alias("hour"), "ride_id")
        .distinct()
        .groupBy("hour")
        .agg(count("*").alias("trips"))
    )
    return hourly_trips.groupBy(
        local_weekday("hour").alias("weekday"), local_hour("hour").alias("hour_of_day")
    ).agg(
        count("*").alias("hours"),
        F.sum("trips").alias("trips"),
        F.max("trips").alias("peak_trips"),
        (F.sum("trips") / count("*")).alias("mean_trips"),
    )


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hourly ingestion volume as 'high', 'low' or 'normal' against a median baseline.

    The baseline covers hours with the same local hour and day type, so each window partition has
    one row per day.
    """
    hourly_counts = count_rows_per_hour(
        read_dataset(spark, data_dir, "filtered_records"), "processed"
    )
    records = col("records")
    baseline = col("baseline")
    verdict = (
        when(records >= _ANOMALY_FACTOR * baseline + _ANOMALY_MARGIN, "high")
        .when(baseline >= _ANOMALY_FACTOR * records + _ANOMALY_MARGIN, "low")
        .otherwise("normal")
    )
    baseline_window = Window.partitionBy(demand_slot("window_start"))
    return (
        hourly_counts.withColumnRenamed("count", "records")
        .withColumn("baseline", median(records).over(baseline_window))
        .withColumn("verdict", verdict)
    )

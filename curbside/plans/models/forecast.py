"""Demand forecasting based on weekly seasonality."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    first,
    get,
    lit,
    map_from_entries,
    map_values,
    sqrt,
    struct,
    try_divide,
    when,
)

from curbside.functions.times import (
    HOUR,
    demand_slot,
    timestamp_literal,
    local_hour,
    shift_time,
    utc_date,
)
from curbside.operators.windows import count_rows_per_hour
from curbside.schemas import PICKUP
from curbside.sources.datasets import read_dataset

# An hourly count is an inlier if it differs from its slot's median by at most this many Poisson
# standard deviations plus this fraction of the median.
_INLIER_DEVIATIONS = 3.0
_INLIER_FRACTION = 0.2

# Days with less than this fraction of an average day's pickups are excluded as incomplete.
_MIN_DAY_FRACTION = 0.25


def forecast_hourly_pickups(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 3, 7, tzinfo=UTC),
    hours: int = 48,
) -> DataFrame:
    """Return the forecast and actual pickup counts for each hour from `start` onwards.

    The forecast is the mean for the same local hour and day type (weekday or weekend) over all
    days before `start`. Surges and outages are excluded from the mean. A day type with no history
    falls back to the other day type.
    """
    if start.timestamp() % 3600:
        raise ValueError("a forecast must start on a full UTC hour")
    records = read_dataset(spark, data_dir, "filtered_records")

    def count_hourly_pickups(in_period: Column) -> DataFrame:
        pickups = records.filter((col("ride_status") == PICKUP) & in_period)
        return count_rows_per_hour(pickups, "timestamp")

    event_time = col("timestamp")
    end = start + timedelta(hours=hours)
    history = count_hourly_pickups(event_time < timestamp_literal(start))
    actual = count_hourly_pickups(
        (event_time >= timestamp_literal(start)) & (event_time < timestamp_literal(end))
    )
    slot_baseline = col("usual")[demand_slot("window_start")]
    fallback_baseline = get(map_values("usual"), 0)
    return (
        spark.range(hours)
        .select(
            shift_time(timestamp_literal(start), col("id") * HOUR).alias("window_start")
        )
        .withColumn("local_hour", local_hour("window_start"))
        .join(_compute_baseline_demand(history), "local_hour", "left")
        .join(actual, "window_start", "left")
        .select(
            "window_start",
            coalesce("count", lit(0)).alias("actual"),
            coalesce(slot_baseline, fallback_baseline, lit(0.0)).alias("forecast"),
        )
    )


def _compute_baseline_demand(history: DataFrame) -> DataFrame:
    """Return, per `local_hour`, a map `usual` from its two demand slots to their baseline counts."""
    count = col("count")
    median = col("median")
    day_count = col("day_count")
    # Weight days by their pickups, so that the years of empty days following a timestamp from a
    # reset clock do not lower the average.
    by_hour = Window.partitionBy("local_hour")
    avg_day_count = try_divide(
        F.sum(day_count**2).over(by_hour), F.sum(day_count).over(by_hour)
    )
    tolerance = _INLIER_DEVIATIONS * sqrt(median + 1) + _INLIER_FRACTION * median
    inlier_mean = avg(when(F.abs(count - median) <= tolerance, count))
    return (
        history.withColumn("slot", demand_slot("window_start"))
        .withColumn("local_hour", local_hour("window_start"))
        .withColumn(
            "day_count", F.sum(count).over(Window.partitionBy(utc_date("window_start")))
        )
        .withColumn("recorded", day_count >= _MIN_DAY_FRACTION * avg_day_count)
        .filter("recorded")
        .withColumn(
            "median", F.median(count).over(Window.partitionBy("local_hour", "slot"))
        )
        .groupBy("local_hour", "slot")
        .agg(coalesce(inlier_mean, first(median)).alias("mean"))
        .groupBy("local_hour")
        .agg(map_from_entries(collect_list(struct("slot", "mean"))).alias("usual"))
    )

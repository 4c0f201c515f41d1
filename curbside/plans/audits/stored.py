"""Audits of the stored aggregates, which may be missing, duplicated or of mixed window lengths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    lit,
    stack,
    try_divide,
    try_subtract,
    when,
)

from curbside.functions.numbers import try_narrow_to_long, widen_long
from curbside.functions.times import (
    DAY,
    HOUR,
    SECOND,
    floor_div,
    floor_time,
    micros_between,
)
from curbside.operators.intervals import gaps_between_periods, totals_by_period
from curbside.operators.parsing import is_stop
from curbside.schemas import DROPOFF, PICKUP
from curbside.sources.datasets import read_dataset

_PASSENGER_SERIES = "passengers"


def reconcile_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored window counts with ingested records, including hours with no stored count."""
    periods = read_dataset(spark, data_dir, "status_counts").withColumnsRenamed(
        {"ride_status": "series", "count": "stored"}
    )
    records = _read_landed_records(
        spark, data_dir, series=col("ride_status"), amount=lit(1)
    )
    return totals_by_period(periods, records).select(
        "window_start",
        "window_end",
        col("series").alias("ride_status"),
        *_comparison_columns()
    )


def reconcile_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored passenger sums with ingested pickups, including hours with no stored sum."""
    periods = read_dataset(spark, data_dir, "passenger_counts").withColumns(
        {"series": lit(PICKUP), "stored": col("sum_passengers")}
    )
    records = _read_landed_records(
        spark, data_dir, series=col("ride_status"), amount=col("passenger_count")
    )
    totals = totals_by_period(periods, records.filter(col("series") == PICKUP))
    return totals.select("window_start", "window_end", *_comparison_columns())


def stored_window_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between stored windows. A nonzero `landed` count means aggregates were lost."""
    status = col("ride_status")
    counts = read_dataset(spark, data_dir, "status_counts").filter(is_stop())
    sums = read_dataset(spark, data_dir, "passenger_counts")
    periods = counts.select(status.alias("series"), "window_start", "window_end").union(
        sums.select(lit(_PASSENGER_SERIES), "window_start", "window_end")
    )
    status_series = array(status)
    series = when(
        status == PICKUP, array_append(status_series, _PASSENGER_SERIES)
    ).otherwise(status_series)
    records = _read_landed_records(
        spark, data_dir, series=explode(series), amount=lit(1)
    )
    return gaps_between_periods(periods, records).select(
        "series",
        "gap_start",
        "gap_end",
        floor_div(micros_between("gap_start", "gap_end"), SECOND).alias("gap_seconds"),
        col("amount").alias("landed"),
    )


def stored_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and passengers by the UTC hour and day in which each stored window starts."""
    status = col("ride_status")
    count = col("count")
    counts = read_dataset(spark, data_dir, "status_counts").select(
        "window_start",
        when(status == PICKUP, count).alias("pickups"),
        when(status == DROPOFF, count).alias("dropoffs"),
    )
    sums = read_dataset(spark, data_dir, "passenger_counts").select(
        "window_start", col("sum_passengers").alias("passengers")
    )
    metric_cols = ("pickups", "dropoffs", "passengers")
    periods = stack(
        lit(2),
        lit("hour"),
        floor_time("window_start", HOUR),
        lit("day"),
        floor_time("window_start", DAY),
    )
    return (
        counts.unionByName(sums, allowMissingColumns=True)
        .select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            *(
                try_narrow_to_long(F.sum(widen_long(name))).alias(name)
                for name in metric_cols
            )
        )
        .withColumn("passengers_per_trip", try_divide("passengers", "pickups"))
    )


def _read_landed_records(
    spark: SparkSession, data_dir: str, series: Column, amount: Column
) -> DataFrame:
    return read_dataset(spark, data_dir, "filtered_records").select(
        series.alias("series"), col("timestamp").alias("time"), amount.alias("amount")
    )


def _comparison_columns() -> list[Column]:
    stored = col("stored")
    recomputed = col("recomputed")
    difference = try_subtract(coalesce(stored, lit(0)), recomputed)
    return [stored, recomputed, difference.alias("diff")]

"""The job's windowed count and sum, applied to a table with an arbitrary schema."""

from pyspark.sql import DataFrame, SparkSession

from curbside.operators.windows import Windows, aggregate_by_window
from curbside.sources.datasets import read_dataset


def count_groups_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    time: str = "ts",
    group: str = "event_type",
    once_per: str = "user_id",
    label: str = "group",
    window_seconds: int = 86400,
) -> DataFrame:
    """Count rows per window and group, with and without deduplication by ID."""
    df = read_dataset(spark, data_dir, table)
    windows = Windows(window_seconds)
    return aggregate_by_window(
        df, windows, time=time, group=group, label=label, once_per=once_per
    )


def total_field_any_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "events",
    time: str = "ts",
    group: str = "event_type",
    once_per: str = "user_id",
    field: str = "value",
    total: str = "total",
    window_seconds: int = 86400,
) -> DataFrame:
    """Sum a field per window and group, both over each ID's earliest row and over all rows."""
    totals = aggregate_by_window(
        read_dataset(spark, data_dir, table),
        Windows(window_seconds),
        time=time,
        group=group,
        once_per=once_per,
        first_by=[time],
        field=field,
        total=total,
    )
    return totals.drop("count", "count_all")

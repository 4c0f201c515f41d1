"""Deduplication and compaction of ingested records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, row_number

from curbside.schemas import FILTERED_RECORDS
from curbside.sources.datasets import read_dataset
from curbside.sources.workspace import get_output_table


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first row per ride and status. Rows with a null ID cannot be matched and are kept."""
    sort_cols = map(asc_nulls_last, ["processed", "timestamp", "passenger_count"])
    row_num = row_number().over(
        Window.partitionBy("ride_id", "ride_status").orderBy(*sort_cols)
    )
    # Spark applies the window group limit in each task before the shuffle, so a hot key shuffles
    # only one row per task.
    ranked = records.filter("ride_id IS NOT NULL").withColumn("landing", row_num)
    deduplicated = ranked.filter("landing = 1").drop("landing")
    return deduplicated.unionByName(records.filter("ride_id IS NULL"))


def compact_filtered_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write deduplicated stops, partitioned by UTC ingestion date, and return the written rows."""
    output_table = get_output_table(spark, target, FILTERED_RECORDS)
    records = deduplicate_records(read_dataset(spark, data_dir, "filtered_records"))
    output_table.replace(records)
    return output_table.read_with_day()

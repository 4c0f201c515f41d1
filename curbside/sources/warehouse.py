"""Output tables of the ride job."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbside.schemas import PICKUP, RIDE_TOTALS, WINDOW_KEY
from curbside.sources.datasets import DATASET_SCHEMAS, dataset_path
from curbside.sources.tables import CatalogTable, Table
from curbside.sources.workspace import create_scratch_folder

RESULT_TABLES = ("status_counts", "passenger_counts", "filtered_records")


class Warehouse:
    """Three result tables and four log tables in one folder, which audits use as their `data_dir`.

    `catalog_names` optionally maps dataset names to catalog tables to use instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog_names: Mapping[str, str] | None = None,
        table_class: type[Table] = Table,
    ):
        def get_table(name: str) -> Table:
            if catalog_names and name in catalog_names:
                return CatalogTable(spark, catalog_names[name], DATASET_SCHEMAS[name])
            return table_class(spark, dataset_path(folder, name), DATASET_SCHEMAS[name])

        self.status_counts = get_table("status_counts")
        self.passenger_counts = get_table("passenger_counts")
        self.filtered_records = get_table("filtered_records")
        self.rejected_messages = get_table("rejected_messages")
        self.recovered_messages = get_table("recovered_messages")
        self.late_messages = get_table("late_messages")
        self.dropped_duplicates = get_table("dropped_duplicates")
        if unknown_names := set(catalog_names or ()) - set(vars(self)):
            raise ValueError(f"the job has no tables {sorted(unknown_names)}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a warehouse of empty tables in scratch storage."""
        return cls(spark, str(create_scratch_folder(spark, "warehouse"))).create()

    def create(self) -> Warehouse:
        """Create the tables that do not exist yet."""
        for table in vars(self).values():
            table.create()
        return self

    def stored_totals(self) -> DataFrame:
        """Join the status and passenger counts. Assumes each window is stored only once."""
        passenger_sums = self.passenger_counts.read().withColumn(
            "ride_status", lit(PICKUP)
        )
        return (
            self.status_counts.read()
            .join(passenger_sums, WINDOW_KEY, "left")
            .select(*RIDE_TOTALS.names)
        )

    def stored_amounts(self) -> DataFrame:
        """Union the three result tables into one schema for comparing runs. `amount` is the value
        of each aggregate row, or the row count per status for `filtered_records`."""
        status_counts = self.status_counts.read().select(
            lit("status_counts"), "ride_status", "window_start", "count"
        )
        passenger_sums = self.passenger_counts.read().select(
            lit("passenger_counts"), lit(PICKUP), "window_start", "sum_passengers"
        )
        record_counts = (
            self.filtered_records.read()
            .groupBy("ride_status")
            .count()
            .select(lit("filtered_records"), "ride_status", lit(None), "count")
        )
        amounts = status_counts.union(passenger_sums).union(record_counts)
        return amounts.toDF("target", "ride_status", "window_start", "amount")

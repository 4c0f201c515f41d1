"""Input datasets in a data directory, each stored as a file or folder named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside import schemas
from curbside.sources.locations import Location
from curbside.sources.subscriptions import FileSubscription, DeliveryOrder
from curbside.sources.tables import Table

_SUFFIX = ".parquet"

DATASET_SCHEMAS = {
    "ride_messages": schemas.ENVELOPE,
    "test_messages": schemas.ENVELOPE,
    "ride_deliveries": StructType(
        [*schemas.DELIVERY, *schemas.columns(ack_time=schemas.TIME)]
    ),
    "ride_points": schemas.PAYLOAD,
    "filtered_records": schemas.FILTERED_RECORDS,
    "status_counts": schemas.STATUS_COUNTS,
    "passenger_counts": schemas.PASSENGER_COUNTS,
    "rejected_messages": schemas.REJECTED_MESSAGES,
    "recovered_messages": schemas.PARSED_MESSAGES,
    "late_messages": schemas.LATE_MESSAGES,
    "dropped_duplicates": schemas.DROPPED_DUPLICATES,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of the named dataset in `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{name}{_SUFFIX}"


def get_dataset_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the `Table` for a dataset in `DATASET_SCHEMAS`. Jobs and reports share this layout."""
    return Table(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, or infer the schema if none is declared."""
    if name in DATASET_SCHEMAS:
        return get_dataset_table(spark, data_dir, name).read()
    return spark.read.parquet(dataset_path(data_dir, name))


def get_ordered_subscription(
    spark: SparkSession, data_dir: str, name: str
) -> FileSubscription:
    """Return a recorded subscription in delivery log order, falling back to row order."""
    has_delivery_log = "delivery_time" in read_dataset(spark, data_dir, name).columns
    order = DeliveryOrder.LOG if has_delivery_log else DeliveryOrder.ROWS
    return FileSubscription(dataset_path(data_dir, name), order=order)


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the current contents of each dataset as a temporary view of the same name."""
    for file_name in Location(spark, data_dir).names(f"*{_SUFFIX}"):
        name = file_name.removesuffix(_SUFFIX)
        read_dataset(spark, data_dir, name).createOrReplaceTempView(f"`{name}`")

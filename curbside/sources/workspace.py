"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.sessions import is_local_mode
from curbside.sources.locations import Location, OwnedFolder
from curbside.sources.tables import Table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory.

    It is required on a cluster. In local mode it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbside-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = _create_unique_folder(spark, prefix)
    folder.remove_at_exit()
    return folder


def get_output_table(
    spark: SparkSession, path: str | None, schema: StructType
) -> Table:
    """Get or create a batch job's output table at `path`, defaulting to scratch storage."""
    table = Table(
        spark, path or create_scratch_folder(spark, "output") / "table", schema
    )
    return table.create().require()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike `checkpoint`, it
    also keeps the data columnar and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, prefix))


@contextmanager
def materialize_temporarily(
    spark: SparkSession, rows: DataFrame
) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, reading them back through `spark`.

    A micro-batch is bound to its stream's session, where adaptive query execution is disabled.
    Staging it moves it to a session that can split skewed joins and broadcast small tables.
    """
    folder = _create_unique_folder(spark, "batch")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


def _create_unique_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    return (
        get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"
    ).make_owned_folder()


def _write_and_read(rows: DataFrame, folder: OwnedFolder) -> DataFrame:
    rows.write.mode("append").parquet(str(folder))
    return folder.spark.read.schema(rows.schema).parquet(str(folder))

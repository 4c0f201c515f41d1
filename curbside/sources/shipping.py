"""Distribute this package so that Python workers on the executors can import it."""

import io
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from curbside.sources.workspace import create_scratch_folder


@cache
def distribute_package(spark: SparkSession) -> None:
    """Ship the package to executors via shared storage, so only the driver needs it installed."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    folder = create_scratch_folder(spark, package_dir.name)
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.qualified())

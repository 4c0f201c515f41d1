"""Reader for raw payload archives: folders of JSON Lines files without message envelopes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbside.schemas import BINARY, STRING, columns

ARCHIVE_LINE = columns(line=STRING)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive as one row per line, with the payload in the binary `data` column.

    Lines are read as bytes rather than with the JSON reader so that they can go through the same
    strict validation as live messages.
    """
    lines = spark.read.schema(ARCHIVE_LINE).text(folder, recursiveFileLookup=True)
    return lines.select(col("line").cast(BINARY).alias("data"))

"""An index of the rides ingested by previous runs, for lookups in each streaming micro-batch."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, to_json

from curbside.operators.membership import BloomFilter
from curbside.sessions import get_shuffle_partitions
from curbside.sources.workspace import create_scratch_folder


def ride_status_key() -> Column:
    """Build `pair`, a null-safe composite string key of `ride_id` and `ride_status`."""
    return to_json(array("ride_id", "ride_status")).alias("pair")


@dataclass(frozen=True)
class RideHistory:
    """Distinct ride/status keys and their Bloom filter. The table is bucketed so joins never shuffle it."""

    pairs: DataFrame
    summary: BloomFilter

    def known_pairs(self, rides: DataFrame) -> DataFrame:
        """Return the distinct keys of `rides` in the history, looking up only Bloom filter hits."""
        flagged = self.summary.check(rides.select(ride_status_key()), "possible")
        return self.pairs.join(flagged.filter("possible"), "pair", "left_semi")


@contextmanager
def indexed_history(records: DataFrame) -> Iterator[RideHistory]:
    """Index a snapshot of the ingested `records` in scratch storage, valid within the `with` block."""
    spark = records.sparkSession
    table_name = f"ride_history_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    folder = create_scratch_folder(spark, "history") / "pairs"
    distinct_keys = (
        records.select(ride_status_key()).distinct().repartition(num_buckets, "pair")
    )
    distinct_keys.write.bucketBy(num_buckets, "pair").saveAsTable(
        table_name, "parquet", path=folder.qualified()
    )
    try:
        pairs = spark.table(table_name)
        yield RideHistory(pairs, BloomFilter.of(pairs, ["pair"], pairs.count()))
    finally:
        spark.sql(f"DROP TABLE {table_name}")

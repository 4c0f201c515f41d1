"""DataFrame helpers shared by the operators. None of them runs Python on the executors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
    struct,
)

from curbside.sessions import use_default_settings, get_shuffle_partitions
from curbside.sources.workspace import materialize

MAX_BROADCAST_ROWS = 500_000

_EAGER_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Deduplicate on the first column, dropping null ids and keeping the greatest row per id.

    The duplicate check shuffles only the ids, since a well-formed table has no duplicates.
    """
    key, *value_columns = rows.columns
    rows = rows.filter(col(key).isNotNull())
    if rows.groupBy(key).agg(count("*").alias("_rows")).filter("_rows > 1").isEmpty():
        return rows
    return (
        rows.groupBy(key)
        .agg(F.max(struct(*value_columns)).alias("_row"))
        .select(key, "_row.*")
    )


def select_texts(docs: DataFrame, *others: Column | str) -> DataFrame:
    """Select `doc_id`, `text` with nulls replaced by empty strings, and the columns in `others`."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"), *others)


def documents(docs: DataFrame, *others: Column | str) -> DataFrame:
    """Apply `select_texts` and deduplicate by `doc_id`."""
    return deduplicate_by_id(select_texts(docs, *others))


def materialize_lookup_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow lookup table for a join whose other side may be skewed.

    Tables of up to `MAX_BROADCAST_ROWS` rows are broadcast. Larger ones use a shuffle join, where
    adaptive query execution can split a hot key because it reads a plain scan, not an aggregate.
    """
    lookup = materialize(rows, label)
    return broadcast(lookup) if lookup.count() <= MAX_BROADCAST_ROWS else lookup


def materialize_and_free_shuffle(rows: DataFrame, label: str) -> DataFrame:
    """Materialize the small result of a large shuffle, with eager cleanup of the shuffle files."""
    with use_default_settings(rows.sparkSession, _EAGER_CLEANUP):
        return materialize(rows, label)


def repartition_round_robin(rows: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Partition groups round-robin by their zero-based `key`, for expensive per-group work.

    Hash partitioning so few keys would cause skew, and adaptive query execution would coalesce the
    partitions by size, regardless of their run time.
    """
    n_partitions = min(n_groups, get_shuffle_partitions(rows.sparkSession))
    return rows.withColumn(key, col(key).cast("int")).repartitionById(n_partitions, key)


def with_prefix_sums(
    rows: DataFrame,
    values: Mapping[str, Column],
    keys: Sequence[str],
    order: Sequence[Column | str],
    range_id: Column,
) -> DataFrame:
    """Add an exclusive prefix sum of each of `values`, grouped by `keys`, which must be non-null.

    `range_id` splits the sort order into consecutive ranges. Each is sorted independently and only
    the range totals are combined, so a skewed key is still spread over many tasks.
    """
    rows = rows.withColumn("_stretch", range_id)
    preceding = (Window.unboundedPreceding, -1)
    across_ranges = (
        Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(*preceding)
    )
    within_range = (
        Window.partitionBy(*keys, "_stretch").orderBy(*order).rowsBetween(*preceding)
    )

    range_sums, offsets, prefix_sums = [], {}, {}
    for name, value in values.items():
        offset_col = f"_{name}_base"
        range_sums.append(F.sum(value).alias(offset_col))
        offsets[offset_col] = coalesce(F.sum(offset_col).over(across_ranges), lit(0))
        prefix_sums[name] = col(offset_col) + coalesce(
            F.sum(value).over(within_range), lit(0)
        )
    range_offsets = (
        rows.groupBy(*keys, "_stretch").agg(*range_sums).withColumns(offsets)
    )
    return (
        rows.join(range_offsets, [*keys, "_stretch"])
        .withColumns(prefix_sums)
        .drop("_stretch", *offsets)
    )


def with_global_prefix_sums(
    rows: DataFrame, values: Mapping[str, Column], order: Sequence[Column | str]
) -> DataFrame:
    """Apply `with_prefix_sums` to the whole table. `order` must not have ties.

    The ranges come from range partitioning, so their number is bounded by the shuffle partition
    count. Range boundaries are sampled, so the rows are materialized to keep them stable.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_stretch", spark_partition_id()
    )
    return with_prefix_sums(
        materialize(partitioned, "ranges"), values, (), order, col("_stretch")
    )

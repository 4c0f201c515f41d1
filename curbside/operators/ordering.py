"""Skew-resistant ordered aggregations that avoid shuffling all rows of a key to one task.

A plain window sorts each key in a single task, and faulty terminals can turn one ride id into a
hot key. These operators split each key's rows into contiguous blocks, process each block
independently, and merge the results in a second pass over one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from curbside.sessions import get_shuffle_partitions

BLOCK = "_block"

_ROWS_PER_ORIGIN_LOG2 = 12

# The minimum support that Spark's `freqItems` accepts.
_MIN_HOT_KEY_SHARE = 1e-4


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can also be applied to its own partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(F.sum, lambda left, right: coalesce(left + right, left, right))
MIN = MergeableAggregate(F.min, least)
MAX = MergeableAggregate(F.max, greatest)

# Maps each measure name to its aggregate and its value for one step between consecutive points.
Measures = Mapping[str, tuple[MergeableAggregate, Column]]


def count_measure(condition: Column | None = None) -> tuple[MergeableAggregate, Column]:
    """Return a measure that counts the steps matching `condition`, or all steps if it is omitted."""
    return SUM, lit(1) if condition is None else when(condition, 1).otherwise(0)


def with_range_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` into roughly equal blocks and add the block id as `BLOCK`.

    Range boundaries are sampled, so they adapt to any distribution but are nondeterministic:
    persist the result if a plan uses it twice. Ties are broken by input position, so even a large
    number of identical rows is spread across partitions. `df` must therefore be read directly from
    files, which a retried task reads in the same order.
    """
    num_blocks = get_shuffle_partitions(df.sparkSession)
    tiebreaker = shiftright(monotonically_increasing_id(), _ROWS_PER_ORIGIN_LOG2)
    return (
        df.withColumn("_origin", tiebreaker)
        .repartitionByRange(num_blocks, *order, "_origin")
        .select(*df.columns, spark_partition_id().alias(BLOCK))
        # Each block moves intact to one partition. This tells Spark that the data is partitioned
        # by block, so downstream windows over blocks avoid an all-to-all shuffle.
        .repartitionById(num_blocks, BLOCK)
    )


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Flag keys large enough to fill a quarter of a shuffle partition. False positives are possible."""
    support = max(1 / (4 * get_shuffle_partitions(df.sparkSession)), _MIN_HOT_KEY_SHARE)
    return col(key).isin(df.freqItems([key], support).first()[0])


def with_running_aggregates(
    df: DataFrame,
    agg: MergeableAggregate,
    values: Mapping[str, Column],
    *,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add a running aggregate column, including the current row, for each entry in `values`.

    Rows are partitioned by `keys`, which must not be null, and sorted by `order`. `block` splits
    them into ranges small enough for one task to sort and must be non-decreasing in `order`; omit
    it if `df` comes from `with_range_blocks`. `df` is evaluated twice.
    """
    if block is not None:
        df = df.withColumn(BLOCK, block)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    block_aggs = df.groupBy(*keys, BLOCK).agg(
        *(agg.aggregate(value).alias(name) for name, value in values.items())
    )
    prefix_aggs = block_aggs.select(
        *keys,
        BLOCK,
        struct(
            *(
                agg.aggregate(col(name)).over(prior_blocks_window).alias(name)
                for name in values
            )
        ).alias("_carried"),
        count("*").over(prior_blocks_window).alias("_earlier"),
    ).filter("_earlier > 0")
    if block is None:
        # Safe to broadcast: only one key can span a range boundary, so there is at most one row per block.
        prefix_aggs = broadcast(prefix_aggs)

    partial_cols = {
        name: agg.aggregate(value).over(running_window)
        for name, value in values.items()
    }
    merged_cols = {
        name: agg.combine(col(name), col("_carried")[name]) for name in values
    }
    return (
        df.withColumns(partial_cols)
        .join(prefix_aggs, [*keys, BLOCK], "left")
        .withColumns(merged_cols)
        .drop(BLOCK, "_carried", "_earlier")
    )


def step_totals(
    df: DataFrame,
    key: str,
    point_cols: Sequence[str],
    measures_fn: Callable[[Column, Column], Measures],
    block: Column,
) -> DataFrame:
    """Aggregate measures over the steps between each key's consecutive distinct points.

    A point is a struct of `point_cols`, which also define the sort order. The measures from
    `measures_fn(previous, current)` count once per distinct point; `previous` is null for a key's
    first point. The result has one row per key and one column per measure.

    `block` buckets the leading `point_cols` and must be non-decreasing in their sort order. The
    full data is shuffled once, by key and block; after that only one summary per block is shuffled.
    """
    previous = col("_previous")
    current = col("_point")
    is_new = col("_is_new")
    measures = measures_fn(previous, current)
    aggregates = {name: agg for name, (agg, _) in measures.items()}
    # A separate projection enables common subexpression elimination across the measures.
    step_cols = {f"_step_{name}": value for name, (_, value) in measures.items()}
    step_cols["_is_new"] = ~previous.eqNullSafe(current)

    def get_step_value(name: str, condition: Column) -> Column:
        return when(condition, col(f"_step_{name}"))

    block_window = Window.partitionBy(key, BLOCK).orderBy(*point_cols)
    block_aggs = (
        df.select(key, *point_cols, block.alias(BLOCK))
        .withColumn("_previous", lag(struct(*point_cols)).over(block_window))
        .withColumn("_point", struct(*point_cols))
        .withColumns(step_cols)
        .groupBy(key, BLOCK)
        .agg(
            # A block's first point is deferred to the second pass, when its predecessor is known.
            F.min(when(previous.isNull(), current)).alias("_point"),
            F.max(current).alias("_last"),
            *(
                agg.aggregate(
                    get_step_value(name, previous.isNotNull() & is_new)
                ).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
    return (
        block_aggs.withColumn(
            "_previous", lag("_last").over(Window.partitionBy(key).orderBy(BLOCK))
        )
        .withColumns(step_cols)
        .groupBy(key)
        .agg(
            *(
                agg.aggregate(
                    agg.combine(col(name), get_step_value(name, is_new))
                ).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )

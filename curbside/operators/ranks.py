"""Exact order statistics per group, without sorting a whole group or collecting it in one task."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    shiftright,
    signum,
    when,
)

from curbside.functions.numbers import wide_sum
from curbside.functions.times import floor_div
from curbside.sources.workspace import materialize

# Maps a group's size to a 1-based position in its values, sorted ascending.
Rank = Callable[[Column], Column]

# A histogram bucket's width is at most 2^20, and at most about 1/256 of its values' magnitude.
_MAX_BUCKET_WIDTH_BITS = 20
_BUCKETS_PER_LOG_UNIT = 256

_MAX_BROADCAST_BUCKETS = 1_000_000


def percentile_rank(percent: int) -> Rank:
    """Return the nearest-rank percentile function: max(ceil(size * percent / 100), 1)."""
    return lambda size: greatest(floor_div(size * percent + 99, 100), lit(1))


def lower_median_rank(size: Column) -> Column:
    """Return the median rank, using the lower of the two middle ranks if `size` is even."""
    return floor_div(size + 1, 2)


def upper_median_rank(size: Column) -> Column:
    """Return the median rank, using the upper of the two middle ranks if `size` is even."""
    return floor_div(size, 2) + 1


def compute_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    sums: Mapping[str, Column] | None = None,
    broadcast_limit: int = _MAX_BROADCAST_BUCKETS,
) -> DataFrame:
    """Compute each group's `size`, its value at each of the `ranks`, and widened integer `sums`.

    `value_col` must be a 64-bit integer column; neither it nor the keys may be null. Spark's
    built-in exact percentile collects each group's values in one task. This scans `df` twice
    instead: first to build a histogram that locates the buckets containing the requested ranks,
    then to count only the values in those buckets.
    """
    sums = sums or {}
    bucket_keys = [*keys, "_bucket"]
    log_bucket = floor(
        signum(value_col) * log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )
    df = df.withColumn(
        "_bucket", shiftright(value_col, _MAX_BUCKET_WIDTH_BITS) + log_bucket
    )

    histogram = df.groupBy(*bucket_keys).agg(
        count("*").alias("_rows"),
        *(wide_sum(expr).alias(name) for name, expr in sums.items()),
    )
    group_window = Window.partitionBy(*keys)
    size = col("size")
    rows_below = col("_below")
    bucket_rows = col("_rows")
    contains_rank = [
        rank(size).between(rows_below + 1, rows_below + bucket_rows)
        for rank in ranks.values()
    ]
    target_buckets = histogram.withColumns(
        {
            "size": F.sum(bucket_rows).over(group_window),
            "_below": F.sum(bucket_rows).over(group_window.orderBy("_bucket"))
            - bucket_rows,
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    ).filter(reduce(or_, contains_rank))
    target_buckets = materialize(target_buckets.drop("_rows"), "wanted-buckets")

    # If there are too many buckets to broadcast, all values are counted before the join. That
    # shuffles more data, but bounds the number of rows per bucket regardless of skew.
    if target_buckets.count() <= broadcast_limit:
        df = df.join(
            broadcast(target_buckets.select(*bucket_keys)), bucket_keys, "left_semi"
        )
    bucket_window = Window.partitionBy(*bucket_keys).orderBy(value_col)
    cumulative_counts = (
        df.groupBy(*bucket_keys, value_col)
        .agg(count("*").alias("_copies"))
        .join(target_buckets, bucket_keys)
        .withColumn("_reached", rows_below + F.sum("_copies").over(bucket_window))
    )
    return cumulative_counts.groupBy(*keys, "size", *sums).agg(
        *(
            F.min(when(col("_reached") >= rank(size), col(value_col))).alias(name)
            for name, rank in ranks.items()
        )
    )

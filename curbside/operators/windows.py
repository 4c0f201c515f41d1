"""Counts and sums per time window, with optional deduplication by ID, for batch and streaming."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
    window,
)
from pyspark.sql.types import IntegralType

from curbside.functions.numbers import try_narrow_to_long, widen_long
from curbside.functions.times import HOUR, period_index, period_start
from curbside.schemas import PICKUP

# Deduplication keeps the first message in this sort order.
MESSAGE_ORDER = ("publish_time", "message_id")

_HOURS_PER_SEQUENCE = 10_000


@dataclass(frozen=True)
class Windows:
    """End-exclusive time windows of length `seconds`, aligned to the epoch plus `offset_seconds`.

    Windows are tumbling by default, or sliding if `slide_seconds` is set.
    """

    seconds: int = 3600
    offset_seconds: int = 0
    slide_seconds: int | None = None

    def __post_init__(self):
        if self.seconds <= 0:
            raise ValueError("a window must be at least one second long")
        if (
            self.slide_seconds is not None
            and not 0 < self.slide_seconds <= self.seconds
        ):
            raise ValueError(
                "windows must slide by at least a second and at most their length"
            )

    @property
    def step_seconds(self) -> int:
        """The interval between the starts of consecutive windows."""
        return self.slide_seconds or self.seconds

    def of(self, time: Column | str) -> Column:
        """Return the `window` struct containing `time`, for use as a grouping key."""
        durations = (
            self.seconds,
            self.step_seconds,
            self.offset_seconds % self.step_seconds,
        )
        return window(time, *(f"{seconds} seconds" for seconds in durations))


HOURLY = Windows()


def window_bounds() -> list[Column]:
    """Flatten the `window` struct into the columns `window_start` and `window_end`."""
    return [
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    ]


def aggregate_by_window(
    rows: DataFrame,
    windows: Windows,
    *,
    time: str,
    group: str,
    label: str = "group",
    once_per: str | None = None,
    first_by: Sequence[Column | str] = (),
    field: str | None = None,
    total: str = "total",
    counted: Column | None = None,
) -> DataFrame:
    """Count rows per window and group, and optionally sum a field.

    If `once_per` is set, rows are deduplicated on that column within each window and group, and
    only the first row ordered by `first_by` contributes its `field`. Null is a valid group and ID,
    a null `field` is treated as 0, and rows with a null `time` are dropped. `counted` is a
    predicate on a row and its `window` that determines whether the row is included in that window.

    Output columns: `window_start`, `window_end`, the group aliased as `label`, `count`, `count_all`
    (including duplicates) and `duplicates`, plus `<total>` and `<total>_all` if `field` is set.

    Deduplication is a first-stage aggregation with the ID among its grouping keys. This distributes
    each window across all executors, combines hot keys before the shuffle, and in streaming keeps
    one small state row per ID until the window closes.
    """
    keys = [windows.of(time), col(group).alias(label)]
    if counted is not None:
        rows, keys[0] = rows.select("*", keys[0]).filter(counted), col("window")
    is_integral = field is not None and isinstance(
        rows.schema[field].dataType, IntegralType
    )
    amount = lit(0) if field is None else coalesce(field, lit(0))

    def safe_sum(values: Column) -> Column:
        return F.sum(widen_long(values) if is_integral else values)

    if once_per is None:
        totals = rows.groupBy(*keys).agg(
            count("*").alias("_rows"), safe_sum(amount).alias("_all")
        )
        totals = totals.withColumns({"_ids": col("_rows"), "_first": col("_all")})
    else:
        # This is a sort-based aggregation, which is fastest with the highest-cardinality key first.
        per_id = rows.groupBy(col(once_per).alias("_id"), *keys).agg(
            count("*").alias("_rows"),
            safe_sum(amount).alias("_all"),
            F.min(struct(*first_by, amount.alias("_amount")))["_amount"].alias(
                "_first"
            ),
        )
        totals = per_id.groupBy("window", label).agg(
            count("*").alias("_ids"),
            F.sum("_rows").alias("_rows"),
            safe_sum(col("_first")).alias("_first"),
            safe_sum(col("_all")).alias("_all"),
        )

    sum_aliases = {} if field is None else {"_first": total, "_all": f"{total}_all"}
    return totals.select(
        *window_bounds(),
        label,
        col("_ids").alias("count"),
        col("_rows").alias("count_all"),
        (col("_rows") - col("_ids")).alias("duplicates"),
        *(
            (try_narrow_to_long(name) if is_integral else col(name)).alias(alias)
            for name, alias in sum_aliases.items()
        ),
    )


def aggregate_ride_totals(
    stops: DataFrame,
    windows: Windows = HOURLY,
    *,
    deduplicate: bool = True,
    time: str = "publish_time",
    first_by: Sequence[Column | str] = MESSAGE_ORDER,
    counted: Column | None = None,
) -> DataFrame:
    """Apply `aggregate_by_window` to stops by status, summing `passenger_count` as `passengers`.

    `sum_passengers` equals `passengers` on pickup rows and is null otherwise. The fleet counts
    passengers at pickup only, since including dropoffs would double-count them.
    """
    totals = aggregate_by_window(
        stops,
        windows,
        time=time,
        group="ride_status",
        label="ride_status",
        once_per="ride_id" if deduplicate else None,
        first_by=first_by,
        field="passenger_count",
        total="passengers",
        counted=counted,
    )
    return totals.withColumn("sum_passengers", when_pickup(col("passengers")))


def when_pickup(value: Column) -> Column:
    """Return `value` for pickup rows and null otherwise."""
    return when(col("ride_status") == PICKUP, value)


def count_rows_per_hour(rows: DataFrame, time: str) -> DataFrame:
    """Return the row `count` per UTC hour (`window_start`), filling gaps between hours with 0."""
    hour = period_index(time, HOUR).alias("hour")
    counts = rows.filter(col(time).isNotNull()).groupBy(hour).count()
    chunk_start = col("start")
    last_hour = col("last")
    hour_spine = (
        # Referencing the count lets both branches reuse one shuffle, so `rows` is scanned once.
        counts.filter("count > 0")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
        # Generate the range in chunks so that an outlier date cannot produce one huge array.
        .withColumn(
            "start", explode(sequence("first", last_hour, lit(_HOURS_PER_SEQUENCE)))
        )
        .withColumn("end", least(chunk_start + (_HOURS_PER_SEQUENCE - 1), last_hour))
        .select(explode(sequence(chunk_start, "end")), lit(0))
    )
    return (
        counts.union(hour_spine)
        .groupBy(period_start(col("hour"), HOUR).alias("window_start"))
        .agg(F.sum("count").alias("count"))
    )

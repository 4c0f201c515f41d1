"""Time interval aggregations that avoid range joins.

A point-in-interval join has no equi-join key to shuffle on. These operators pre-aggregate
timestamps into time buckets, so the intermediate data scales with the time range rather than the
event volume, and then make a single sweep-line pass with running sums.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    stack,
    struct,
    unix_micros,
    when,
)

from curbside.functions.numbers import try_narrow_to_long, total, wide_sum, widen_long
from curbside.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    period_index,
    period_start,
    shift_time,
)
from curbside.operators.ordering import SUM, with_running_aggregates
from curbside.sources.workspace import materialize

# Candidate bucket sizes, coarsest first. Each evenly divides the previous one.
_GRIDS = (HOUR, MINUTE, SECOND, 1000, 1)
_GRID_STEPS_PER_BLOCK = 1 << 20

# At equal timestamps, starts sort before ends so that adjacent periods leave no gap.
# Points sort last, which makes periods start-inclusive and end-exclusive.
_OPENS, _CLOSES, _POINTS = 0, 1, 2


def active_intervals_by_minute(
    intervals: DataFrame, start_col: str, end_col: str, amount: Column
) -> DataFrame:
    """Aggregate the intervals active (start <= `at_time` < end) at each minute boundary that has
    any, returning their count (`spans`), total `amount` and `earliest` start.

    Intervals covering the same minutes are pre-aggregated. Those with the same start minute are
    then accumulated from longest to shortest, so each minute is exploded once per start minute
    rather than once per interval.
    """
    first, last = col("_first"), col("_last")
    pre_aggregated = (
        intervals.withColumns(
            {
                "_first": period_index(shift_time(start_col, -1), MINUTE) + 1,
                "_last": period_index(shift_time(end_col, -1), MINUTE),
            }
        )
        .filter(first <= last)
        .groupBy(first, last)
        .agg(
            count("*").alias("spans"),
            wide_sum(amount).alias("amount"),
            F.min(start_col).alias("earliest"),
        )
    )
    longest_first = Window.partitionBy(first).orderBy(last.desc())
    cumulative = pre_aggregated.select(
        F.sum("spans").over(longest_first).alias("spans"),
        F.sum("amount").over(longest_first).alias("amount"),
        F.min("earliest").over(longest_first).alias("earliest"),
        sequence(coalesce(lead(last).over(longest_first) + 1, first), last).alias(
            "_minutes"
        ),
    )
    return (
        cumulative.withColumn("_minute", explode("_minutes"))
        .groupBy(period_start(col("_minute"), MINUTE).alias("at_time"))
        .agg(
            F.sum("spans").alias("spans"),
            total("amount").alias("amount"),
            F.min("earliest").alias("earliest"),
        )
    )


def totals_by_period(periods: DataFrame, points: DataFrame) -> DataFrame:
    """Reconcile each period's stored total with the total recomputed from its points.

    `periods` has `series`, `window_start`, `window_end` and `stored`; periods may repeat, overlap
    and have any length. `points` has `series`, `time` and `amount`. The result has one row per
    distinct period with its `stored` and `recomputed` totals. Points outside all periods of their
    series are grouped into one row per UTC hour, with a null `stored`.
    """
    event_type = col("_kind")
    running_total = col("_amount_so_far")
    is_point = event_type == _POINTS
    hour = floor_time("_time", HOUR)
    contribution = when(is_point, col("_amount")).otherwise(
        -col("_change") * running_total
    )
    return (
        _sweep(periods, points)
        .filter(~is_point | (col("_depth") == 0))
        .groupBy(
            "series",
            coalesce("window_start", hour).alias("window_start"),
            coalesce("window_end", shift_time(hour, HOUR)).alias("window_end"),
        )
        .agg(
            try_narrow_to_long(F.max("_stored")).alias("stored"),
            total(contribution).alias("recomputed"),
        )
    )


def gaps_between_periods(periods: DataFrame, points: DataFrame) -> DataFrame:
    """Find the gaps in period coverage between each series' earliest start and latest end.

    `periods` has `series`, `window_start` and `window_end`; `points` has `series`, `time` and
    `amount`. The result has `series`, `gap_start`, `gap_end` and the total `amount` in the gap.
    """
    # Sentinel periods just outside each series bound any leading or trailing gap left by an empty period.
    earliest = col("earliest")
    latest = col("latest")
    sentinels = (
        periods.groupBy("series")
        .agg(
            F.min("window_start").alias("earliest"), F.max("window_end").alias("latest")
        )
        .filter(earliest < latest)
        .select(
            "series",
            stack(
                lit(2),
                shift_time(earliest, -HOUR),
                earliest,
                latest,
                shift_time(latest, HOUR),
            ),
        )
    )
    padded_periods = (
        periods.select("series", "window_start", "window_end")
        .filter("window_start < window_end")
        .union(sentinels)
    )
    events = _sweep(padded_periods.withColumn("stored", lit(0)), points)

    event_type = col("_kind")
    active_count = col("_depth")
    start_flag = (event_type == _OPENS).cast("int")
    # The count of prior period starts is constant across a gap and its endpoints, so it is the gap id.
    return (
        events.filter(active_count == start_flag)
        .groupBy("series", (col("_opened") - start_flag).alias("_gap"))
        .agg(
            F.min(when(event_type == _CLOSES, col("_time"))).alias("gap_start"),
            F.min(when(event_type == _OPENS, col("_time"))).alias("gap_end"),
            total("_amount").alias("amount"),
        )
        .filter("gap_start < gap_end")
        .drop("_gap")
    )


def _hourly_grids(periods: DataFrame) -> DataFrame:
    """For each `_hour` split by period bounds, return the coarsest `_grid` aligned with all of them.

    An unaligned bound therefore forces finer buckets only within its own hour.
    """
    bounds = periods.select(explode(array("window_start", "window_end")).alias("bound"))
    aligned_grids = [when(unix_micros("bound") % grid == 0, grid) for grid in _GRIDS]
    by_hour = bounds.groupBy(period_index("bound", HOUR).alias("_hour"))
    return by_hour.agg(F.min(coalesce(*aligned_grids)).alias("_grid")).filter(
        col("_grid") < HOUR
    )


def _sweep(periods: DataFrame, points: DataFrame) -> DataFrame:
    """Sweep each series' period bounds and bucketed points in time order, adding running totals of
    point amounts (`_amount_so_far`), started periods (`_opened`) and active periods (`_depth`).
    """
    delta = (col("window_start") < col("window_end")).cast("int")

    def build_event(event_type: int, time_col: str, change: Column) -> Column:
        return struct(
            lit(event_type).alias("_kind"),
            col(time_col).alias("_time"),
            change.alias("_change"),
        )

    events = array(
        build_event(_OPENS, "window_start", delta),
        build_event(_CLOSES, "window_end", -delta),
    )
    bounds = (
        periods.groupBy("series", "window_start", "window_end")
        .agg(wide_sum("stored").alias("_stored"))
        .select("*", inline(events), widen_long(lit(0)).alias("_amount"))
    )
    # Materialize the grids so that Spark has the size statistics to broadcast them automatically.
    grids = materialize(_hourly_grids(periods), "grids")
    finest_grid = grids.agg(F.min("_grid")).first()[0] or HOUR
    bucketed_points = (
        points.filter("time IS NOT NULL")
        .join(grids, period_index("time", HOUR) == col("_hour"), "left")
        .groupBy(
            "series", floor_time("time", coalesce("_grid", lit(HOUR))).alias("_time")
        )
        .agg(wide_sum("amount").alias("_amount"))
        .withColumns({"_kind": lit(_POINTS), "_change": lit(0)})
    )
    change = col("_change")
    return with_running_aggregates(
        materialize(
            bounds.unionByName(bucketed_points, allowMissingColumns=True), "sweep"
        ),
        SUM,
        {
            "_amount_so_far": col("_amount"),
            "_opened": (change > 0).cast("int"),
            "_depth": change,
        },
        keys=["series"],
        order=["_time", "_kind"],
        block=period_index("_time", finest_grid * _GRID_STEPS_PER_BLOCK),
    )

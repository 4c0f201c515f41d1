"""Jobs that append the aggregates of each publish-time window once, after the window closes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, percentile_approx
from pyspark.sql.types import StructType

from curbside.functions.times import (
    LOCAL_OFFSET_HOURS,
    seconds_between,
    format_utc_timestamp,
)
from curbside.operators.parsing import (
    BAD_TYPE,
    MISSING,
    is_object,
    extract_numeric_field,
    parse_and_validate,
    valid_messages,
    valid_stops,
)
from curbside.operators.windows import (
    HOURLY,
    MESSAGE_ORDER,
    Windows,
    aggregate_ride_totals,
    window_bounds,
    aggregate_by_window,
)
from curbside.schemas import DOUBLE, DROPOFF, BOOLEAN, LONG, RIDE_TOTALS, TIME, columns
from curbside.sources.tables import Table
from curbside.streaming.replays import replay, create_replay_run
from curbside.streaming.runner import StreamRun
from curbside.streaming.watermarks import Watermark

REJECT_RATES = columns(
    window_start=TIME,
    window_end=TIME,
    messages=LONG,
    unparsable=LONG,
    incomplete=LONG,
    bad_type=LONG,
    reject_share=DOUBLE,
    alert=BOOLEAN,
)
LAG_PERCENTILES = columns(
    window_start=TIME, messages=LONG, p50=DOUBLE, p90=DOUBLE, p99=DOUBLE
)

_LAG_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def field_totals_schema(total: str = "meter_total") -> StructType:
    """Return the output schema of `run_field_totals`."""
    return columns(window_start=TIME, window_end=TIME, rides=LONG, **{total: DOUBLE})


def run_ride_totals(run: StreamRun, target: Table, windows: Windows = HOURLY) -> None:
    """Append ride and passenger totals per window and status, deduplicated by ride.

    Deduplicating by ride also removes redeliveries, so no state is needed for message ids.
    """
    watermark = Watermark(run, windows.step_seconds)
    totals_df = aggregate_ride_totals(
        watermark.on(valid_stops(run.messages())), windows
    )
    _append_windows(watermark, totals_df, target, windows=windows)


def run_field_totals(
    run: StreamRun,
    target: Table,
    field: str = "meter_reading",
    total: str = "meter_total",
    status: str = DROPOFF,
    windows: Windows = HOURLY,
) -> None:
    """Append each window's ride count and, as `total`, the sum of `field` over each ride's first message.

    `field` is any top-level key of the payload. Values other than finite JSON numbers count as 0.
    """
    watermark = Watermark(run, windows.step_seconds)
    stops_df = valid_stops(run.messages()).filter(col("ride_status") == status)
    totals_df = aggregate_by_window(
        watermark.on(stops_df.withColumn("_amount", extract_numeric_field(field))),
        windows,
        time="publish_time",
        group="ride_status",
        once_per="ride_id",
        first_by=MESSAGE_ORDER,
        field="_amount",
        total=total,
    )
    totals_df = totals_df.withColumnRenamed("count", "rides")
    _append_windows(
        watermark, totals_df, target, windows=windows, field=field, status=status
    )


def run_reject_rates(
    run: StreamRun, target: Table, tolerate_one_in: int = 20, windows: Windows = HOURLY
) -> None:
    """Append each window's reject counts by category, with an alert if the rate exceeds 1 / `tolerate_one_in`."""
    watermark = Watermark(run, windows.step_seconds)
    reason = col("reason")
    messages_df = watermark.once(
        parse_and_validate(run.messages(), ()).select(*MESSAGE_ORDER, reason)
    )
    rates_df = messages_df.groupBy(windows.of("publish_time")).agg(
        count("*").alias("messages"),
        count_if(~is_object()).alias("unparsable"),
        count_if(reason.startswith(MISSING)).alias("incomplete"),
        count_if(reason == BAD_TYPE).alias("bad_type"),
        (count(reason) / count("*")).alias("reject_share"),
        (count(reason) * tolerate_one_in > count("*")).alias("alert"),
    )
    _append_windows(
        watermark, rates_df.select("*", *window_bounds()), target, windows=windows
    )


def run_lag_percentiles(
    run: StreamRun, target: Table, accuracy: int = 2000, windows: Windows = HOURLY
) -> None:
    """Append percentiles of the lag in seconds from event time to publish time, across all statuses.

    Each window keeps one mergeable sketch. The relative rank error is at most 1 / `accuracy`.
    """
    watermark = Watermark(run, windows.step_seconds)
    timestamped_df = valid_messages(run.messages(), ["timestamp"]).filter(
        "timestamp IS NOT NULL"
    )
    lag = seconds_between("timestamp", "publish_time").alias("lag")
    lag_stats_df = (
        watermark.once(timestamped_df.select("message_id", "publish_time", lag))
        .groupBy(windows.of("publish_time"))
        .agg(
            count("*").alias("messages"),
            percentile_approx("lag", list(_LAG_QUANTILES.values()), accuracy).alias(
                "lags"
            ),
        )
    )
    percentile_cols = [
        col("lags")[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)
    ]
    percentiles_df = lag_stats_df.select(*window_bounds(), "messages", *percentile_cols)
    _append_windows(
        watermark, percentiles_df, target, windows=windows, accuracy=accuracy
    )


def daily_totals_local(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 86400,
    offset_seconds: int = -LOCAL_OFFSET_HOURS * 3600,
) -> DataFrame:
    """Return ride and passenger totals per local day, with window bounds as strings for a warehouse loader."""
    windows = Windows(window_seconds, offset_seconds)
    totals_df = replay(
        create_replay_run(spark, data_dir),
        run_ride_totals,
        RIDE_TOTALS,
        windows=windows,
    )
    return totals_df.withColumns(
        {bound: format_utc_timestamp(bound) for bound in ("window_start", "window_end")}
    )


def stream_sliding_counts(
    spark: SparkSession,
    data_dir: str,
    window_seconds: int = 3600,
    slide_seconds: int = 300,
) -> DataFrame:
    """Return ride and passenger totals over sliding windows (by default one hour, every five minutes)."""
    windows = Windows(window_seconds, slide_seconds=slide_seconds)
    return replay(
        create_replay_run(spark, data_dir),
        run_ride_totals,
        RIDE_TOTALS,
        windows=windows,
    )


def hourly_meter_totals(
    spark: SparkSession,
    data_dir: str,
    field: str = "meter_reading",
    total: str = "meter_total",
) -> DataFrame:
    """Return hourly revenue as the sum of dropoff meter readings, deduplicated by ride."""
    run = create_replay_run(spark, data_dir)
    return replay(
        run, run_field_totals, field_totals_schema(total), field=field, total=total
    )


def reject_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rate of invalid messages, flagging hours above 5%."""
    return replay(create_replay_run(spark, data_dir), run_reject_rates, REJECT_RATES)


def approx_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate hourly percentiles of the lag between event time and publish time."""
    return replay(
        create_replay_run(spark, data_dir), run_lag_percentiles, LAG_PERCENTILES
    )


def _append_windows(
    watermark: Watermark, aggregates_df: DataFrame, target: Table, **state_options
):
    watermark.run.checkpoint.pin(**state_options)
    watermark.execute(
        aggregates_df.select(*target.schema.names), target.require().append_batch
    )

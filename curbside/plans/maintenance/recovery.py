"""Jobs that reprocess quarantined messages with relaxed validation and correct the aggregates.

Every write is an upsert and the quarantine table is updated last, so a recovery can be stopped
and rerun at any point. Pause the ride job while it runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    timestamp_micros,
    unix_micros,
)

from curbside.operators.parsing import (
    MISSING,
    NOT_OBJECT,
    is_stop,
    valid_messages,
    valid_stops,
)
from curbside.operators.windows import aggregate_ride_totals, window_bounds
from curbside.schemas import PARSED_MESSAGES, PICKUP, RIDE_TOTALS, WINDOW_KEY
from curbside.sources.warehouse import Warehouse
from curbside.sources.workspace import materialize_temporarily
from curbside.streaming.replays import create_replay_run
from curbside.streaming.ride_job import JobOptions
from curbside.streaming.ride_job_replays import replay_ride_job

_ARRAY_PATTERN = r"(?s)\A[ \t\n\r]*+\[(.*)\][ \t\n\r]*+\z"
_OBJECT_START_PATTERN = r"\A[ \t\n\r]*+\{"


def parse_recoverable_rejects(rejects: DataFrame) -> DataFrame:
    """Return the rejected messages that are valid under two relaxed rules, as `PARSED_MESSAGES`.

    An array holding a single object is unwrapped, and a missing timestamp defaults to null. The
    default is prepended to every object, which is safe because a duplicate key's last value wins.
    """
    payload = regexp_replace(col("data").cast("string"), _ARRAY_PATTERN, "$1")
    payload = regexp_replace(payload, _OBJECT_START_PATTERN, '{"timestamp":null,')
    candidates = rejects.filter(col("reason").isin(NOT_OBJECT, f"{MISSING}timestamp"))
    patched = candidates.select(
        "message_id", "publish_time", payload.cast("binary").alias("data")
    )
    return valid_messages(patched).select(*PARSED_MESSAGES.names)


def recover_messages(
    warehouse: Warehouse, deliveries: DataFrame, options: JobOptions
) -> None:
    """Move recoverable rejects to `recovered_messages` and recompute the windows of their stops.

    The job must have closed those windows, and `deliveries` must contain all their messages, since
    a recovered message may duplicate or precede another message of the same ride. `options` must
    match the options that the job ran with.
    """
    rejects_table = warehouse.rejected_messages.require()
    recovered_table = warehouse.recovered_messages.create().require()
    window = options.windows.of("publish_time")
    with materialize_temporarily(
        rejects_table.spark, parse_recoverable_rejects(rejects_table.read())
    ) as recoverable:
        recovered_table.upsert(recoverable, ["message_id"])
        affected_windows = (
            recoverable.filter(is_stop()).select(window, "ride_status").distinct()
        )
        in_period = _publish_time_filter(affected_windows)
        stops = (
            valid_stops(deliveries.filter(in_period))
            .select(*PARSED_MESSAGES.names)
            .distinct()
        )
        stops = stops.union(recovered_table.read().filter(in_period & is_stop()))
        totals = aggregate_ride_totals(
            stops, options.windows, deduplicate=options.deduplicate
        )
        totals = totals.join(
            affected_windows.select("*", *window_bounds()), WINDOW_KEY, "left_semi"
        )
        with materialize_temporarily(rejects_table.spark, totals) as corrected_totals:
            warehouse.status_counts.upsert(corrected_totals, WINDOW_KEY)
            pickup_totals = corrected_totals.filter(col("ride_status") == PICKUP)
            warehouse.passenger_counts.upsert(
                pickup_totals, ["window_start", "window_end"]
            )
            warehouse.dropped_duplicates.upsert(corrected_totals, WINDOW_KEY)
        rejects_table.delete(recoverable, ["message_id"])


def recover_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ride, passenger and recovered-message counts after a replay and a recovery."""
    run = create_replay_run(spark, data_dir)
    options = JobOptions(deduplicate=True)
    warehouse = replay_ride_job(run, deduplicate=options.deduplicate)
    recover_messages(warehouse, run.subscription.read(spark), options)
    recovered = warehouse.recovered_messages.read()
    counts = recovered.groupBy(
        options.windows.of("publish_time"), "ride_status"
    ).count()
    counts = counts.select(
        *window_bounds(), "ride_status", col("count").alias("recovered")
    )
    corrected_totals = warehouse.stored_totals().join(counts, WINDOW_KEY, "left")
    return corrected_totals.select(*RIDE_TOTALS.names, "recovered").fillna(
        {"recovered": 0}
    )


def _publish_time_filter(windows: DataFrame) -> Column:
    """Build a filter spanning the first to the last `window`, using literals to allow pushdown."""
    bounds = windows.agg(
        F.min(unix_micros("window.start")), F.max(unix_micros("window.end"))
    )
    start, end = (timestamp_micros(lit(micros or 0)) for micros in bounds.first())
    return col("publish_time").between(start, end)

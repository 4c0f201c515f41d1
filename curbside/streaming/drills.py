"""Operational drills that run the ride job on recorded messages in a scratch folder."""

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from curbside.schemas import RIDE_TOTALS, WINDOW_KEY
from curbside.sources.subscriptions import FileSubscription, DeliveryOrder
from curbside.sources.tables import Table
from curbside.sources.warehouse import Warehouse
from curbside.sources.workspace import create_scratch_folder
from curbside.streaming.health import get_subscription_health
from curbside.streaming.ride_job import JobOptions, run_landing, run_ride_job
from curbside.streaming.runner import StreamRun, StopCondition

_LANDING_OPTIONS = JobOptions(raw_messages=True)
_LOSSLESS_OPTIONS = JobOptions(
    deduplicate=True, raw_messages=True, close_after_seconds=None
)

_SAMPLE_INTERVAL_SECONDS = 0.5


class _DuplicateWriteTable(Table):
    """A table that appends every batch twice, simulating a retry after a pre-commit failure."""

    def append(self, df: DataFrame, write_id: str) -> None:
        super().append(df, write_id)
        super().append(df, write_id)


def run_restart_drill(
    chunks: Sequence[DataFrame], options: JobOptions = _LOSSLESS_OPTIONS
) -> DataFrame:
    """Restart the job after each input chunk and return the stored amounts.

    The result must match an uninterrupted run. Chunks may be in any order because windows stay
    open until the stream ends. Every write is repeated, and the final restart has no new input.
    """
    run, warehouse = _set_up_drill(chunks[0], _DuplicateWriteTable)
    for chunk in chunks[:-1]:
        run.subscription.deliver(chunk)
        run_ride_job(run, warehouse, options)
    run.subscription.deliver(chunks[-1])
    for _ in range(2):
        run_ride_job(replace(run, until=StopCondition.END), warehouse, options)
    return warehouse.stored_amounts()


def run_timing_drill(
    chunks: Sequence[DataFrame], options: JobOptions = _LANDING_OPTIONS
) -> DataFrame:
    """Run the job on each consecutive chunk of a feed, leaving the last windows open.

    Returns the stored windows, each with its number of late stop events in `late`.
    """
    run, warehouse = _set_up_drill(chunks[0])
    for chunk in chunks:
        run.subscription.deliver(chunk)
        run_ride_job(run, warehouse, options)
    late_counts = (
        warehouse.late_messages.read()
        .groupBy(*WINDOW_KEY)
        .agg(count("*").alias("late"))
    )
    totals = warehouse.stored_totals().join(late_counts, WINDOW_KEY, "left")
    return totals.select(*RIDE_TOTALS.names, coalesce("late", lit(0)).alias("late"))


def run_purge_drill(
    initial_messages: DataFrame, backlog: DataFrame, before: datetime
) -> DataFrame:
    """Land the initial messages, deliver a backlog, purge and rerun; return all landed records."""
    run, warehouse = _set_up_drill(initial_messages)
    run.subscription.deliver(initial_messages)
    run_landing(run, warehouse)
    run.subscription.deliver(backlog)
    run.purge(before)
    run_landing(run, warehouse)
    return warehouse.filtered_records.read()


def run_monitoring_drill(
    chunks: Sequence[DataFrame], options: JobOptions = _LANDING_OPTIONS
) -> DataFrame:
    """Deliver each chunk to the running job in one burst and poll its health until it catches up.

    Returns all samples from `get_subscription_health`.
    """
    run, warehouse = _set_up_drill(chunks[0])
    query_name = run.checkpoint.identity()
    samples = []
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            run_ride_job, replace(run, until=StopCondition.STOPPED), warehouse, options
        )
        try:
            for chunk in chunks:
                run.subscription.deliver(chunk)
                samples.append(get_subscription_health(run).toArrow())
                while samples[-1]["backlog"][0].as_py() and not job_future.done():
                    time.sleep(_SAMPLE_INTERVAL_SECONDS)
                    samples.append(get_subscription_health(run).toArrow())
        finally:
            # Keep retrying, since the job may not have started its query yet.
            while not job_future.done():
                for query in run.spark.streams.active:
                    if query.name == query_name:
                        query.stop()
                wait([job_future], _SAMPLE_INTERVAL_SECONDS)
        job_future.result()
    return run.spark.createDataFrame(
        pa.concat_tables(samples, promote_options="default")
    )


def _set_up_drill(
    messages: DataFrame, table_class: type[Table] = Table
) -> tuple[StreamRun, Warehouse]:
    """Create a catch-up run on an empty subscription for `messages`, and an empty warehouse."""
    spark = messages.sparkSession
    folder = create_scratch_folder(spark, "drill")
    order = (
        DeliveryOrder.LOG
        if "delivery_time" in messages.columns
        else DeliveryOrder.BATCHES
    )
    subscription = FileSubscription(
        str((folder / "subscription").make_folder()), order=order
    )
    warehouse = Warehouse(spark, str(folder / "warehouse"), table_class=table_class)
    return (
        StreamRun(spark, subscription, str(folder / "job"), StopCondition.CAUGHT_UP),
        warehouse.create(),
    )

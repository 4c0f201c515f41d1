"""Health metrics for a job that reads a file subscription.

The job publishes Spark's progress reports, and the backlog is every delivery they do not yet
cover. A job is a single query, so a delivery is acknowledged only after all output tables are
written. Any application can sample the metrics, whether the job is running, stalled or down.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros

from curbside.functions.times import timestamp_literal, seconds_between
from curbside.streaming.progress import ProgressLog
from curbside.streaming.runner import StreamRun


def get_subscription_health(run: StreamRun) -> DataFrame:
    """Return a single row of current health metrics, reading only the pending files.

    `batches` and `handled` count committed batches and deliveries, and `handled_per_second` is the
    last batch's throughput. `backlog` counts unacknowledged deliveries. Among those,
    `oldest_waiting` is the earliest publish time and `oldest_age_seconds` is its lag behind the
    latest, which serves as the broker's clock even when replaying an old feed.
    `longest_wait_seconds` is the time since the first pending delivery became available.
    """
    progress = ProgressLog(run.checkpoint).latest
    backlog = run.subscription.read(run.spark, run.checkpoint.purged_before())
    if progress.acknowledged_micros is not None:
        backlog = backlog.filter(
            unix_micros("available") > progress.acknowledged_micros
        )
    now = timestamp_literal(datetime.now(UTC))
    return backlog.agg(
        now.alias("sampled_at"),
        lit(progress.batch + 1).cast("long").alias("batches"),
        lit(progress.handled).cast("long").alias("handled"),
        lit(progress.handled_per_second).cast("double").alias("handled_per_second"),
        count("*").alias("backlog"),
        F.min("publish_time").alias("oldest_waiting"),
        seconds_between(F.min("publish_time"), F.max("publish_time")).alias(
            "oldest_age_seconds"
        ),
        seconds_between(F.min("available"), now).alias("longest_wait_seconds"),
    )

"""Replay a recorded subscription through a job in a scratch folder to inspect its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbside.sessions import get_shuffle_partitions
from curbside.sources.datasets import dataset_path
from curbside.sources.subscriptions import FileSubscription, DeliveryOrder
from curbside.sources.workspace import get_output_table, create_scratch_folder
from curbside.streaming.runner import StreamRun, StopCondition

# About three million messages per state partition.
_BATCH_BYTES_PER_PARTITION = 128 << 20


def create_replay_run(
    spark: SparkSession,
    data_dir: str,
    subscription: str = "ride_messages",
    order: DeliveryOrder = DeliveryOrder.BATCHES,
    **options,
) -> StreamRun:
    """Create a run that reads a subscription in `data_dir` to the end, with no late data.

    The recording is read in size-limited batches, and the allowed lateness is inferred from its
    files, so state is evicted as early as the file order permits.
    """
    batch_bytes = _BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)
    path = dataset_path(data_dir, subscription)
    checkpoint = create_scratch_folder(spark, "replay")
    source = FileSubscription(path, batch_bytes=batch_bytes, order=order)
    return StreamRun(
        spark,
        source,
        str(checkpoint),
        StopCondition.END,
        lateness_seconds=None,
        **options,
    )


def replay(
    run: StreamRun, job: Callable[..., None], schema: StructType, **options
) -> DataFrame:
    """Run `job(run, target, **options)` against an empty target table and return its contents."""
    target = get_output_table(run.spark, None, schema)
    job(run, target, **options)
    return target.read()

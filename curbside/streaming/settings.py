"""Default Spark settings for streaming queries. Values set on the session take precedence."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from curbside.sessions import (
    SHUFFLE_PARTITIONS_SETTING,
    PARQUET_TIMESTAMP_SETTINGS,
    use_default_settings,
    get_shuffle_partitions,
)
from curbside.sources.locations import Location

_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_NO_DATA_BATCHES_SETTING = f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

_STATE_SETTINGS = {
    # State holds a row per recent message, so store it on disk rather than on the heap.
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a lookup before every write.
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merge sessions before the shuffle so that a hot ride id cannot overload a single task.
    f"{_STREAMING_CONF_PREFIX}.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Jobs may start concurrently in one session and must not mistake each other's defaults for explicit settings.
_LOCK = threading.Lock()


@contextmanager
def use_query_settings(
    checkpoint: Location, emits_on_watermark: bool
) -> Iterator[None]:
    """Apply default settings while a query starts and copies them, then restore the session config."""
    spark = checkpoint.spark
    settings = {
        **_STATE_SETTINGS,
        **PARQUET_TIMESTAMP_SETTINGS,
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
        _NO_DATA_BATCHES_SETTING: str(emits_on_watermark).lower(),
    }
    if checkpoint.is_local():
        # On a mounted file system the default checkpoint file manager spawns shell commands for every rename.
        manager_class = (
            f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
        )
        settings[f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass"] = manager_class
    with _LOCK, use_default_settings(spark, settings):
        if (
            emits_on_watermark
            and spark.conf.get(_NO_DATA_BATCHES_SETTING).lower() != "true"
        ):
            raise ValueError(
                f"the last windows would never close without {_NO_DATA_BATCHES_SETTING}"
            )
        yield

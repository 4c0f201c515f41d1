"""Subscriptions: sources of message envelopes with at-least-once delivery.

Each row has the envelope columns plus `available`, the earliest time a consumer could have read
it. Subscriptions with a known delivery order also expose that order in an `arrival` column.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    element_at,
    format_string,
    map_from_entries,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from curbside.functions.times import timestamp_literal
from curbside.operators.arrivals import arrival_by_log, arrival_by_row
from curbside.schemas import DELIVERY, ENVELOPE
from curbside.sources.locations import Location


class DeliveryOrder(Enum):
    """How a subscription's delivery order is determined."""

    BATCHES = "batches"
    """No explicit order. Deliveries in the same micro-batch are treated as simultaneous."""

    ROWS = "rows"
    """Ordered by Parquet file modification time, then by row position within each file."""

    LOG = "log"
    """Ordered by broker `delivery_time` and `delivery_id`. Files must arrive in delivery order."""


@dataclass(frozen=True)
class FileSubscription:
    """A subscription backed by a folder of broker export files, or by a single file.

    Each micro-batch reads at most `batch_limit` files or, if that is unset, about `batch_bytes`
    bytes. By default it reads all pending files. In JSON files, `data` is base64-encoded.
    """

    path: str
    format: str = "parquet"
    batch_limit: int | None = None
    batch_bytes: int | None = None
    order: DeliveryOrder = DeliveryOrder.BATCHES

    @property
    def is_limited(self) -> bool:
        """Whether micro-batches are rate-limited and may leave a backlog."""
        return bool(self.batch_limit or self.batch_bytes)

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read all deliveries as a batch, optionally only those published at or after `since`."""
        raw_df = spark.read.load(
            self.path, self.format, self._schema, recursiveFileLookup=True
        )
        return self._deliveries(raw_df, since)

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read the deliveries as a stream, oldest file first.

        The `since` filter is pushed down to the scan, which skips older data using file statistics.
        """
        reader = spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        elif self.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        location = Location(spark, self.path)
        # The file stream source accepts a folder or a glob, but not a plain file path.
        raw_df = reader.load(
            location.as_glob() if location.is_file() else self.path, self.format
        )
        return self._deliveries(raw_df, since)

    def deliver(self, messages: DataFrame) -> None:
        """Stage message envelopes and publish them to the folder with a single rename."""
        staging_folder = Location(messages.sparkSession, self.path).make_draft()
        messages.select(*self._schema.names).write.save(
            str(staging_folder), self.format, "append"
        )
        staging_folder.publish_as(uuid.uuid4().hex)

    def post(self, spark: SparkSession, payloads: Sequence[bytes]) -> None:
        """Publish payloads in order with the current timestamp, for use on a test subscription."""
        id_prefix = uuid.uuid4().hex
        now = datetime.now(UTC)
        rows = [
            (f"{id_prefix}-{index:06d}", now, None, data)
            for index, data in enumerate(payloads)
        ]
        self.deliver(spark.createDataFrame(rows, ENVELOPE))

    @property
    def _schema(self) -> StructType:
        return DELIVERY if self.order is DeliveryOrder.LOG else ENVELOPE

    def _deliveries(self, raw_df: DataFrame, since: datetime | None) -> DataFrame:
        extra_columns = [col("_metadata.file_modification_time").alias("available")]
        if self.order is not DeliveryOrder.BATCHES:
            extra_columns.append(
                arrival_by_log()
                if self.order is DeliveryOrder.LOG
                else arrival_by_row()
            )
        return _filter_published_since(
            raw_df.select(*ENVELOPE.names, *extra_columns), since
        )


@dataclass(frozen=True)
class KafkaSubscription:
    """A Kafka topic whose record values are the payloads. Requires Spark's Kafka connector.

    `batch_limit` caps the messages per micro-batch. `options` are passed to the connector.
    """

    servers: str
    topic: str
    batch_limit: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_limited(self) -> bool:
        """Whether micro-batches are rate-limited and may leave a backlog."""
        return bool(self.batch_limit)

    def read(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read the topic as a batch, optionally only messages published at or after `since`."""
        return self._deliveries(spark.read, since)

    def stream(self, spark: SparkSession, since: datetime | None = None) -> DataFrame:
        """Read the topic as a stream. A new query starts at `since` or at the earliest offset."""
        return self._deliveries(spark.readStream, since)

    def connector_options(self, since: datetime | None = None) -> dict[str, str]:
        """Build the Kafka connector options."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "includeHeaders": "true",
        }
        if since is None:
            options["startingOffsets"] = "earliest"
        else:
            options["startingTimestamp"] = str(int(since.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        if self.batch_limit:
            options["maxOffsetsPerTrigger"] = str(self.batch_limit)
        return options | dict(self.options)

    def _deliveries(self, reader, since: datetime | None) -> DataFrame:
        envelopes = kafka_to_envelopes(
            reader.load(format="kafka", **self.connector_options(since))
        )
        return _filter_published_since(
            envelopes.withColumn("available", col("publish_time")), since
        )


Subscription = FileSubscription | KafkaSubscription


def kafka_to_envelopes(records: DataFrame) -> DataFrame:
    """Convert Kafka records to envelopes. Message IDs are zero-padded so they sort by offset."""
    headers = col("headers")

    def get_last_header(name: Column) -> Column:
        value = element_at(F.filter(headers, lambda header: header["key"] == name), -1)[
            "value"
        ]
        return struct(name, value.cast("string"))

    attributes = map_from_entries(
        transform(array_distinct(headers["key"]), get_last_header)
    )
    return records.select(
        format_string("%s-%06d-%020d", "topic", "partition", "offset").alias(
            "message_id"
        ),
        col("timestamp").alias("publish_time"),
        attributes.alias("attributes"),
        col("value").alias("data"),
    )


def _filter_published_since(deliveries: DataFrame, since: datetime | None) -> DataFrame:
    return (
        deliveries.filter(col("publish_time") >= timestamp_literal(since))
        if since
        else deliveries
    )

"""Helpers for running vectorized Python functions on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.llm import arrays
from curbside.sources.shipping import distribute_package

Columns = Mapping[str, np.ndarray | pa.Array | Sequence]

# Per-word arrays use roughly 20 times as much memory as the text itself.
BATCH_BYTES = 2 << 20

_TRANSFER_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 8 << 20


class OutputSchema:
    """The output schema of a UDF, in both Spark and Arrow form."""

    def __init__(self, spark: SparkSession, schema: str | StructType):
        distribute_package(spark)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._arrow_schema = to_arrow_schema(self.schema)

    def batch(self, columns: Columns) -> pa.RecordBatch:
        """Build a record batch of the schema's columns, cast to their declared types."""
        return pa.RecordBatch.from_pydict(dict(columns), self._arrow_schema)

    def table(self, columns: Columns) -> pa.Table:
        """Like `batch`, but return an Arrow table as grouped UDFs require."""
        return pa.Table.from_batches([self.batch(columns)])


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream the batches of each partition through `func`.

    Spark's default 10,000-row batches are buffered several times in transit, so this sets a byte
    limit unless the session already has one. The limit stays set because evaluation is lazy.
    """
    if rows.sparkSession.conf.get(_TRANSFER_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(_TRANSFER_BYTES_SETTING, _TRANSFER_BYTES)
    output = OutputSchema(rows.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(output.batch, func(batches))
        _release_memory()

    return rows.mapInArrow(process_partition, output.schema)


def map_texts(
    docs: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply `func` to the documents in batches of a few megabytes of `text`."""
    return map_partitions(
        docs, lambda batches: map(func, text_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must ensure that group sizes are bounded."""
    output = OutputSchema(rows.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        result = output.table(func(as_batch(group)))
        if group.get_total_buffer_size() > BATCH_BYTES:
            _release_memory()
        return result

    return rows.groupBy(*keys).applyInArrow(process_group, output.schema)


def schema_without_text(docs: DataFrame, added_schema: str) -> StructType:
    """Return the schema of `docs` without `text`, followed by the fields of `added_schema`.

    Added fields take precedence on name conflicts.
    """
    added = StructType.fromDDL(added_schema)
    passthrough = [
        field
        for field in docs.schema
        if field.name.lower() not in ("text", *added.names)
    ]
    return StructType([*passthrough, *added])


def batch_to_columns(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Return a batch's columns by name. A UDF may return more columns than its schema declares."""
    return dict(zip(batch.column_names, batch.columns))


def as_batch(table: pa.Table) -> pa.RecordBatch:
    """Convert a non-empty table to a single record batch."""
    return pa.concat_batches(table.to_batches())


def text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at document boundaries so each holds at most `BATCH_BYTES` plus one text."""
    for batch in batches:
        starts = arrays.lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        for start, end in pairwise(
            arrays.run_offsets(arrays.run_starts(starts // BATCH_BYTES))
        ):
            yield batch.slice(start, end - start)


def coalesce_arrays(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of at least `size` elements. The last may be smaller."""
    buffer = []
    for part in parts:
        buffer.append(part)
        if sum(map(len, buffer)) >= size:
            chunk, buffer = np.concatenate(buffer), []
            yield chunk
    if buffer:
        yield np.concatenate(buffer)


def numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a numeric or boolean column with no nulls to a NumPy array."""
    return batch[name].to_numpy(zero_copy_only=False)


def _release_memory() -> None:
    """Release unused memory, as both pools would otherwise stay at peak size in reused workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()

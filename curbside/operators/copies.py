"""A map-side combiner for streaming deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate on `keys` within each Arrow batch, keeping the first row.

    On a stream, `dropDuplicates` shuffles every duplicate of a key to the task that holds its
    state. Running this first limits even a hot key to one row per batch of thousands.

    Each column in `greatest` is set to its maximum across the key's rows in the batch.
    """
    keys = list(keys)
    aggregates = [("_row", "min"), *((name, "max") for name in greatest)]

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = pa.table(batch.select([*keys, *greatest]))
            indexed = projected.append_column("_row", [np.arange(len(batch))])
            aggregated = indexed.group_by(keys, use_threads=False).aggregate(aggregates)
            deduped = batch.take(aggregated["_row_min"].combine_chunks())
            for name in greatest:
                col_index = deduped.column_names.index(name)
                deduped = deduped.set_column(
                    col_index, name, aggregated[f"{name}_max"].combine_chunks()
                )
            yield deduped

    return df.mapInArrow(deduplicate_batches, df.schema)

"""Compact sharded lookup tables over hashed keys, probed with keys extracted from documents.

The shard count scales with the corpus, so each shard is built in bounded memory. If the total size
is within `MAX_BROADCAST_BYTES`, the shards are broadcast and probing needs no shuffle. Otherwise,
the lookup keys are shuffled to their shards. Both strategies return the same results.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from curbside.llm import arrays, tasks
from curbside.llm.frames import repartition_round_robin, materialize_and_free_shuffle
from curbside.llm.tasks import Columns
from curbside.sources.workspace import materialize

MAX_BROADCAST_BYTES = 128 << 20
KEYS_PER_SHARD = 2_000_000

# Within a shard, counted keys are truncated to their low 48 bits. Because shard size is fixed,
# fewer than one key in a hundred million collides, regardless of corpus size.
_SHORT_KEY_DTYPE = np.dtype([("low", "<u4"), ("high", "<u2")])
_BYTES_PER_WORD = 6


class Shard(Protocol):
    """A lookup structure for one key range."""

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return one value per key, with a fixed dtype."""


# Maps a document batch to its lookup keys and a callback that builds the output from their values.
PrepareLookup = Callable[
    [pa.RecordBatch], tuple[np.ndarray, Callable[[np.ndarray], Columns]]
]


@dataclass(frozen=True)
class ShardedTable:
    """Materialized shards that partition the 64-bit key space into equal ranges."""

    rows: DataFrame
    n_shards: int
    n_bytes: int
    totals: Mapping[str, int]
    key_type: np.dtype = np.dtype(np.uint64)

    @classmethod
    def of_rows(
        cls, entries: DataFrame, build: Callable[[pa.RecordBatch], Shard]
    ) -> ShardedTable:
        """Build each shard from its rows in `entries`, where `key` must be a unique hash."""
        entries = materialize(entries, "entries")
        n_shards = entries.count() // KEYS_PER_SHARD + 1
        shard_id = shiftright(shiftrightunsigned("key", 32) * n_shards, 32)
        return cls._build(entries.withColumn("shard", shard_id), n_shards, build, ())

    @classmethod
    def of_counts(
        cls,
        docs: DataFrame,
        keys_of: Callable[[pa.RecordBatch], np.ndarray],
        build: Callable[[np.ndarray, np.ndarray], Shard],
        keys_per_word: int = 1,
        totals: Sequence[str] = (),
    ) -> ShardedTable:
        """Count keys across all documents and build each shard from its keys and counts.

        Shards receive keys truncated as in `truncate_keys`. `totals` names shard attributes to sum.
        """
        n_keys = keys_per_word * (_text_bytes(docs) // _BYTES_PER_WORD)
        n_shards = n_keys // KEYS_PER_SHARD + 1
        count_keys = partial(_count_locally, keys_of, n_shards)
        counts = tasks.map_partitions(
            docs, count_keys, "shard long, keys binary, counts binary"
        )
        table = cls._build(
            counts, n_shards, lambda rows: build(*_merge_counts(rows)), totals
        )
        return replace(table, key_type=_SHORT_KEY_DTYPE)

    @classmethod
    def _build(cls, entries: DataFrame, n_shards: int, build, totals: Sequence[str]):
        def build_shard(group: pa.RecordBatch) -> Columns:
            shard = build(group.drop_null())
            content = pickle.dumps(shard, pickle.HIGHEST_PROTOCOL)
            columns = {
                "shard": group["shard"][:1],
                "content": [content],
                "bytes": [len(content)],
            }
            return columns | {name: [getattr(shard, name)] for name in totals}

        # Add a null placeholder row per shard so that empty shards are built too.
        placeholders = entries.sparkSession.range(n_shards, numPartitions=1).toDF(
            "shard"
        )
        entries = entries.unionByName(placeholders, allowMissingColumns=True)
        entries = repartition_round_robin(entries, "shard", n_shards)
        sum_columns = ("bytes", *totals)
        schema = "shard int, content binary, " + ", ".join(
            f"{name} long" for name in sum_columns
        )
        shards = tasks.map_groups(entries, ["shard"], build_shard, schema)
        rows = materialize_and_free_shuffle(shards, "shards")
        n_bytes, *sums = rows.agg(*map(F.sum, sum_columns)).first()
        return cls(
            rows.select("shard", "content"), n_shards, n_bytes, dict(zip(totals, sums))
        )

    def probe(
        self, docs: DataFrame, prepare: PrepareLookup, value_type, schema: str
    ) -> DataFrame:
        """Look up the keys from `prepare` and apply its callback, returning one row per document.

        The result has the columns of `docs` except `text`, followed by the columns of `schema`.
        """
        result_schema = tasks.schema_without_text(docs, schema)

        def probe_batch(
            batch: pa.RecordBatch, lookup: Callable[[np.ndarray], np.ndarray]
        ) -> Columns:
            keys, finalize = prepare(batch)
            order = arrays.argsort_hashes(keys)
            runs = arrays.run_offsets(arrays.run_starts(keys := keys[order]))
            values = np.empty(len(keys), value_type)
            values[order] = np.repeat(lookup(keys[runs[:-1]]), np.diff(runs))
            return tasks.batch_to_columns(batch) | finalize(values)

        if self.n_bytes <= MAX_BROADCAST_BYTES:
            return self._probe_broadcast(docs, probe_batch, value_type, result_schema)
        return self._probe_routed(docs, prepare, probe_batch, value_type, result_schema)

    def _probe_broadcast(
        self, docs: DataFrame, probe_batch, value_type, result_schema: StructType
    ):
        shard_rows = self.rows.toLocalIterator(prefetchPartitions=True)
        shards = {row.shard: pickle.loads(row.content) for row in shard_rows}
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(shards)

        def lookup(keys: np.ndarray) -> np.ndarray:
            values = np.empty(len(keys), value_type)
            shard_ids, offsets = _split_by_shard(keys, len(broadcast_shards.value))
            for shard_id, (start, end) in zip(shard_ids, pairwise(offsets)):
                values[start:end] = broadcast_shards.value[shard_id].lookup(
                    keys[start:end]
                )
            return values

        return tasks.map_texts(
            docs, lambda batch: probe_batch(batch, lookup), result_schema
        )

    def _probe_routed(
        self,
        docs: DataFrame,
        prepare,
        probe_batch,
        value_type,
        result_schema: StructType,
    ):
        """Shuffle keys to their shards, deduplicating per document block to avoid hot keys."""
        n_shards, key_type = self.n_shards, self.key_type
        output = tasks.OutputSchema(docs.sparkSession, result_schema)
        n_blocks = _text_bytes(docs) // tasks.BATCH_BYTES + 1
        blocks = docs.withColumn("_block", pmod(xxhash64("doc_id"), lit(n_blocks)))

        def build_requests(block: pa.RecordBatch) -> Columns:
            keys = np.sort(prepare(block)[0])
            keys = keys[arrays.run_starts(keys)]
            shard_ids, offsets = _split_by_shard(keys, n_shards)
            sender = np.full(len(shard_ids), block["_block"][0].as_py())
            content = _pack_keys(keys, offsets, key_type)
            return {"sender": sender, "shard": shard_ids, "content": content}

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            values, _ = arrays.unpack(responses.sort_by("shard")["content"], value_type)
            return output.table(probe_batch(tasks.as_batch(block), lambda _: values))

        schema = "sender long, shard long, content binary"
        requests = tasks.map_groups(blocks, ["_block"], build_requests, schema)
        queue = requests.unionByName(self.rows, allowMissingColumns=True).repartition(
            "shard"
        )
        queue = queue.sortWithinPartitions("shard", asc_nulls_first("sender"))
        responses = tasks.map_partitions(
            queue, partial(_serve_lookups, key_type), schema
        )
        cogrouped = blocks.groupBy("_block").cogroup(responses.groupBy("sender"))
        return cogrouped.applyInArrow(finalize_block, output.schema)


def truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to the low 48 bits that `ShardedTable.of_counts` keeps."""
    return keys & np.uint64(2 ** (8 * _SHORT_KEY_DTYPE.itemsize) - 1)


def _text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, padded by one word per document so empty texts count."""
    return docs.agg(F.sum(octet_length("text") + _BYTES_PER_WORD)).first()[0] or 0


def _split_by_shard(
    sorted_keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = arrays.hash_range_index(sorted_keys, n_shards)
    offsets = arrays.run_offsets(arrays.run_starts(shard_ids))
    return shard_ids[offsets[:-1]], offsets


def _pack_keys(
    keys: np.ndarray, offsets: np.ndarray, key_type: np.dtype
) -> pa.BinaryArray:
    if key_type != _SHORT_KEY_DTYPE:
        return arrays.pack(keys, offsets)
    truncated = np.empty(len(keys), _SHORT_KEY_DTYPE)
    truncated["low"], truncated["high"] = keys, keys >> 32
    return arrays.pack(truncated, offsets)


def _unpack_keys(column: pa.Array, key_type: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    keys, offsets = arrays.unpack(column, key_type)
    if key_type == _SHORT_KEY_DTYPE:
        keys = keys["high"].astype(np.uint64) << 32 | keys["low"]
    return keys, offsets


def _count_locally(
    keys_of, n_shards: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    for keys in tasks.coalesce_arrays(
        map(keys_of, tasks.text_batches(batches)), KEYS_PER_SHARD
    ):
        keys.sort()
        runs = arrays.run_offsets(arrays.run_starts(keys))
        keys = keys[runs[:-1]]
        shard_ids, offsets = _split_by_shard(keys, n_shards)
        yield {
            "shard": shard_ids,
            "keys": _pack_keys(keys, offsets, _SHORT_KEY_DTYPE),
            "counts": arrays.pack(np.diff(runs).astype(np.uint32), offsets),
        }


def _merge_counts(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    keys, _ = _unpack_keys(rows["keys"], _SHORT_KEY_DTYPE)
    counts, _ = arrays.unpack(rows["counts"], np.uint32)
    order = arrays.argsort_hashes(keys << 64 - 8 * _SHORT_KEY_DTYPE.itemsize)
    keys = keys[order]
    runs = arrays.run_offsets(arrays.run_starts(keys))
    return keys[runs[:-1]], arrays.sequence_sums(counts[order], runs)


def _serve_lookups(
    key_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[Columns]:
    """Serve a stream of lookups. Each shard's own row (null `sender`) must precede its requests."""
    shard = None
    for batch in batches:
        runs = arrays.run_offsets(arrays.run_starts(tasks.numbers(batch, "shard")))
        for start, end in pairwise(runs):
            requests = batch.slice(start, end - start)
            if requests["sender"].null_count:
                shard = pickle.loads(requests["content"][0].as_py())
                requests = requests.slice(1)
            if len(requests):
                keys, offsets = _unpack_keys(requests["content"], key_type)
                values = arrays.pack(shard.lookup(keys), offsets)
                yield {
                    "sender": requests["sender"],
                    "shard": requests["shard"],
                    "content": values,
                }

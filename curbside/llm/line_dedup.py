"""Deduplicate lines shared by many documents, using a sharded minimal perfect hash table.

Only line hashes are shuffled, to compute their document frequencies. The counts are stored in
compact arrays of about six bytes per distinct line, which each document probes. Lines are never
joined or regrouped.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from curbside.llm import arrays, tasks
from curbside.llm.frames import documents
from curbside.llm.perfect_hash import CountTable
from curbside.llm.shards import ShardedTable
from curbside.llm.text import Lines, first_occurrence_mask, hash_strings

_LINE_LOOKUP_DTYPE = np.dtype([("is_common", bool), ("keeper", "<i8")])


def dedup_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Keep each common line only in the highest-id document that contains it.

    Lines are compared by a normalised key, with ASCII whitespace trimmed and A-Z lowercased. A key
    is common if it has at least `min_chars` code points and occurs in at least `min_documents`
    documents. Duplicates within a document count once, and are all kept or all dropped.

    Returns `doc_id`, the `carry` columns, the remaining `text`, `n_lines` and `n_dropped`. Null or
    empty text counts as one empty line. A document whose lines are all dropped is returned with
    empty text. See the package docstring for handling of null or duplicate ids, empty inputs and
    extra columns.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be positive")
    docs = documents(docs, *carry)
    line_docs_df = tasks.map_texts(
        docs.select("doc_id", "text"),
        partial(_line_document_pairs, min_chars),
        "key long, doc_id long",
    )
    counts_df = line_docs_df.groupBy("key").agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    index = ShardedTable.of_rows(counts_df, partial(_LineShard, min_documents))
    schema = "text string, n_lines long, n_dropped long"
    return index.probe(
        docs, partial(_prepare_lookup, min_chars), _LINE_LOOKUP_DTYPE, schema
    )


class _LineShard:
    """Document frequencies for a range of line hashes, and the `doc_id` keeping each common line."""

    def __init__(self, min_documents: int, rows: pa.RecordBatch):
        keys = tasks.numbers(rows, "key").view(np.uint64)
        counts = tasks.numbers(rows, "documents")
        self._min_documents = min_documents
        self._table = CountTable(keys, counts)
        is_common = counts >= min_documents
        slots = self._table.slots(keys[is_common])
        order = np.argsort(slots)
        self._common_slots = slots[order]
        self._keepers = tasks.numbers(rows, "keeper")[is_common][order]

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        slots = self._table.slots(keys)
        results = np.zeros(len(keys), _LINE_LOOKUP_DTYPE)
        results["is_common"] = is_common = (
            self._table.counts[slots] >= self._min_documents
        )
        ranks = np.searchsorted(self._common_slots, slots[is_common])
        results["keeper"][is_common] = self._keepers[ranks]
        return results


def _hash_long_lines(lines: Lines, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of normalised lines with at least `min_chars` code points."""
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.strings))
    positions = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    return positions, hash_strings(keys.take(positions))


def _line_document_pairs(min_chars: int, batch: pa.RecordBatch) -> tasks.Columns:
    lines = Lines(batch["text"])
    positions, keys = _hash_long_lines(lines, min_chars)
    doc_indices = lines.owners[positions]
    is_first = first_occurrence_mask(keys, doc_indices)
    return {
        "key": keys[is_first].view(np.int64),
        "doc_id": batch["doc_id"].take(doc_indices[is_first]),
    }


def _prepare_lookup(min_chars: int, batch: pa.RecordBatch):
    lines = Lines(batch["text"])
    positions, keys = _hash_long_lines(lines, min_chars)

    def drop_duplicate_lines(results: np.ndarray) -> tasks.Columns:
        doc_ids = tasks.numbers(batch, "doc_id")[lines.owners[positions]]
        drop_mask = np.zeros(len(lines.strings), bool)
        drop_mask[positions] = results["is_common"] & (results["keeper"] != doc_ids)
        return {
            "text": lines.without(drop_mask),
            "n_lines": np.diff(lines.offsets),
            "n_dropped": arrays.sequence_sums(drop_mask, lines.offsets),
        }

    return keys, drop_duplicate_lines

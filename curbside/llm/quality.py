"""Quality filtering based on cross-document line frequency.

Boilerplate such as menus, footers and notices recurs across a host's documents. These lines are
removed, and documents that are mostly boilerplate are rejected. Only hashes are shuffled, on a
composite key of host and line, so large hosts do not cause partition skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, least, lit, xxhash64

from curbside.llm import arrays, tasks
from curbside.llm.frames import documents, materialize_lookup_table
from curbside.llm.perfect_hash import CountTable
from curbside.llm.shards import ShardedTable
from curbside.llm.text import (
    Lines,
    Words,
    first_occurrence_mask,
    hash_strings,
    window_hashes,
)
from curbside.sources.workspace import materialize

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3

_RESULT_SCHEMA = """text string, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, kept boolean, n_boilerplate_lines long,
    n_boilerplate_words long, depleted boolean"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for lines and documents."""

    # A line is boilerplate if its document frequency within a host exceeds both thresholds.
    max_line_documents: int = 4
    max_line_share: float = 0.01
    # A document is flagged `depleted` if more than this fraction of its words is boilerplate.
    max_boilerplate_share: float = 0.5
    # Base rules, evaluated on the original text before boilerplate removal.
    min_words: int = 50
    max_repeat_share: float = 0.5
    # Caps the document frequency that `max_line_share` allows, regardless of host size.
    line_documents_ceiling: int = 100


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove per-host boilerplate lines, compute quality metrics and flag the documents to keep.

    Lines are compared by their lowercased words, with all numbers normalized to one value.
    Documents with identical text count once, so exact duplicates do not become boilerplate.

    Returns `doc_id`, the `carry` columns, the `text` without boilerplate, and:

    - `n_words`, `word_chars` and `n_symbols`: counts of words, their code points, and `SYMBOLS`;
    - `n_dup_lines`: non-blank lines that duplicate an earlier line in the document;
    - `n_repeat_words`: words covered by trigrams that occur more than once in the document;
    - `n_boilerplate_lines` and `n_boilerplate_words`: counts of removed lines and words;
    - `base_failed`, `depleted`, and `kept` if neither is true. Values equal to a threshold pass.

    Null hosts are grouped as one host. Null or empty text has no words and fails the base rules.
    See the package docs for the handling of null or duplicate ids, empty input and other columns.
    """
    docs = documents(docs, xxhash64(host).alias("_host"), *carry)
    boilerplate = _find_boilerplate_lines(docs.select("text", "_host"), rules)
    table = ShardedTable.of_rows(boilerplate, _build_count_table)
    return table.probe(
        docs, partial(_prepare_lookup, rules), np.int64, _RESULT_SCHEMA
    ).drop("_host")


def _find_boilerplate_lines(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `key` and `documents` count of each line that exceeds its host's thresholds."""
    occurrences = tasks.map_texts(
        docs, _line_occurrences, "host long, key long, content long"
    )
    counts = occurrences.groupBy("host", "key").agg(
        count_distinct("content").alias("documents")
    )
    counts = materialize(
        counts.filter(col("documents") > rules.max_line_documents), "lines"
    )
    hosts = counts.filter("key = host").select(
        "host", col("documents").alias("host_documents")
    )
    lines = counts.filter("key != host").join(
        materialize_lookup_table(hosts, "hosts"), "host"
    )
    share_threshold = col("host_documents") * rules.max_line_share
    is_frequent = col("documents") > least(
        share_threshold, lit(rules.line_documents_ceiling)
    )
    return lines.filter(is_frequent).select("key", "documents")


def _build_count_table(rows: pa.RecordBatch) -> CountTable:
    return CountTable(
        tasks.numbers(rows, "key").view(np.uint64), tasks.numbers(rows, "documents")
    )


class _HashedLines:
    """The lines and words of a batch, with a hash key for each non-blank line."""

    def __init__(self, batch: pa.RecordBatch):
        self.lines = Lines(batch["text"])
        self.words = Words(self.lines.strings)
        self.worded = np.flatnonzero(np.diff(self.words.offsets))
        self.owners = self.lines.owners[self.worded]
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(self.words.vocabulary), "[0-9]+", "0"
        )
        word_hashes = hash_strings(normalized)[self.words.numbers]
        line_hashes = arrays.sequence_hashes(word_hashes, self.words.offsets)
        hosts = tasks.numbers(batch, "_host").view(np.uint64)[self.owners]
        self.keys = arrays.hash_integers(
            arrays.extend_hash(hosts, line_hashes[self.worded])
        )


def _line_occurrences(batch: pa.RecordBatch) -> tasks.Columns:
    """For each document, emit a row per distinct line plus a host-keyed row to count documents."""
    hashed = _HashedLines(batch)
    hosts = tasks.numbers(batch, "_host")
    is_first = first_occurrence_mask(hashed.keys, hashed.owners)
    doc_indices = np.append(hashed.owners[is_first], np.arange(len(batch)))
    return {
        "host": hosts[doc_indices],
        "key": np.append(hashed.keys[is_first].view(np.int64), hosts),
        "content": hash_strings(batch["text"]).view(np.int64)[doc_indices],
    }


def _prepare_lookup(rules: QualityRules, batch: pa.RecordBatch):
    hashed = _HashedLines(batch)

    def finalize(doc_frequencies: np.ndarray) -> tasks.Columns:
        lines = hashed.lines
        metrics = _compute_quality_metrics(hashed)
        drop_mask = np.zeros(len(lines.strings), bool)
        drop_mask[hashed.worded] = doc_frequencies > 0
        n_words = metrics["n_words"]
        n_removed_words = arrays.sequence_sums(
            np.diff(hashed.words.offsets) * drop_mask, lines.offsets
        )
        exceeds_boilerplate_limit = (
            n_removed_words > rules.max_boilerplate_share * n_words
        )
        is_repetitive = metrics["n_repeat_words"] > rules.max_repeat_share * n_words
        base_failed = is_repetitive | (n_words < rules.min_words)
        return metrics | {
            "text": lines.without(drop_mask),
            "base_failed": base_failed,
            "kept": ~(base_failed | exceeds_boilerplate_limit),
            "n_boilerplate_lines": arrays.sequence_sums(drop_mask, lines.offsets),
            "n_boilerplate_words": n_removed_words,
            "depleted": exceeds_boilerplate_limit,
        }

    return hashed.keys, finalize


def _compute_quality_metrics(hashed: _HashedLines) -> dict[str, np.ndarray]:
    lines, words = hashed.lines, hashed.words
    word_offsets = words.offsets[lines.offsets]
    symbol_counts = pc.count_substring_regex(words.vocabulary, SYMBOLS)
    is_first = first_occurrence_mask(
        hash_strings(lines.strings)[hashed.worded], hashed.owners
    )
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": arrays.sequence_sums(
            words.total(pc.utf8_length(words.vocabulary)), lines.offsets
        ),
        "n_symbols": arrays.sequence_sums(words.total(symbol_counts), lines.offsets),
        "n_dup_lines": np.bincount(
            hashed.owners[~is_first], minlength=len(word_offsets) - 1
        ),
        "n_repeat_words": _count_repeated_words(words.numbers, word_offsets),
    }


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each document that are covered by an n-gram repeated within it."""
    doc_word_hashes = arrays.hash_integers(arrays.owners(offsets) << 32 | word_ids)
    ngram_hashes, starts, _ = window_hashes(doc_word_hashes, offsets, REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    duplicates = np.flatnonzero(~arrays.run_starts(ngram_hashes[order]))
    starts = starts[order[np.append(duplicates - 1, duplicates)]]
    return arrays.sequence_sums(
        arrays.range_coverage_mask(starts, starts + REPEAT_WINDOW, offsets[-1]), offsets
    )

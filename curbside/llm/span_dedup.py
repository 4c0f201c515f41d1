"""Deduplicate passages using a sliding window of sentences, as in the C4 corpus (Raffel et al.).

A span starts at every sentence. Each span hash is joined to the first document that contains it,
and sentences covered by later occurrences are removed. The first document is found by aggregation,
so even a passage that appears in a third of all documents is never collected in one partition.

A passage with no punctuation, or one embedded in long sentences, may contain no complete span, and
different line breaks produce different spans. To cover these cases, word n-grams throughout the
text are also used as spans. Winnowing (Schleimer et al.) selects the same n-grams in every copy.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from curbside.llm import arrays, tasks
from curbside.llm.frames import documents, materialize_and_free_shuffle
from curbside.llm.text import Words, first_occurrence_mask, window_hashes
from curbside.sources.workspace import materialize

# Matches a sentence-final word: terminal punctuation, then any closing quotes, brackets or markup.
_LAST_WORD = r"[.!?…。！？][^\pL\pN]*$"


@dataclass(frozen=True)
class SpanConfig:
    """Span length settings.

    A span covers `sentences` sentences and is extended until it has `min_words`, since a few short
    sentences can repeat by chance. It ends early once it has `enough_words`. Each window of
    `passage_words` words also contributes an n-gram of `enough_words` words as a span, regardless
    of sentence and line boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 40
    passage_words: int = 51

    def __post_init__(self):
        if self.sentences < 1:
            raise ValueError("a span needs a sentence")
        if not 1 <= self.min_words <= self.enough_words <= self.passage_words:
            raise ValueError(
                "1 <= min_words <= enough_words <= passage_words must hold"
            )


def dedup_spans(
    docs: DataFrame, spans: SpanConfig = SpanConfig(), carry: Sequence[str] = ()
) -> DataFrame:
    """Keep only the first occurrence of each span, ordered by `doc_id` and then text position.

    Sentences end at word-final terminal punctuation or at the end of a line. Spans are compared by
    their lowercased words. Any duplicate of `passage_words` words is at least partly removed,
    regardless of alignment or line breaks. Remaining text keeps its spelling, spacing and line
    breaks.

    Returns `doc_id`, the `carry` columns, the remaining `text`, `n_sentences`, `n_removed`
    (sentences with any words removed) and `removed_words`. Null or empty text has no sentences, and
    text too short for a span is unchanged. Fully duplicated documents are kept with empty text.
    See the package docs for the handling of null or duplicate ids, empty input and other columns.
    """
    docs = documents(docs, *carry)
    schema = "span long, doc_id long, start int, length int, is_first_in_text boolean"
    occurrences = tasks.map_texts(
        docs.select("doc_id", "text"), partial(_hash_spans, spans), schema
    )
    ranges = collect_list(struct("start", "length")).alias("_repeats")
    duplicates = (
        _find_duplicate_occurrences(materialize(occurrences, "spans"))
        .groupBy("doc_id")
        .agg(ranges)
    )

    added_schema = "text string, n_sentences long, n_removed long, removed_words long"
    joined = docs.join(
        materialize_and_free_shuffle(duplicates, "repeats"), "doc_id", "left"
    )
    return tasks.map_texts(
        joined, _remove_spans, tasks.schema_without_text(docs, added_schema)
    )


def _find_duplicate_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each span.

    Duplicates within a document are already flagged, so only one row per span and document is
    joined.
    """
    candidates = occurrences.filter("is_first_in_text")
    first_docs = candidates.groupBy("span").agg(
        F.min("doc_id").alias("first"), count("*").alias("uses")
    )
    # Materialize to a plain scan so that AQE can split the skewed join on a very common span.
    first_docs = materialize_and_free_shuffle(
        first_docs.filter("uses > 1").drop("uses"), "firsts"
    )
    cross_doc_duplicates = (
        candidates.join(first_docs, "span").filter("doc_id != first").drop("first")
    )
    return cross_doc_duplicates.unionByName(occurrences.filter("NOT is_first_in_text"))


class _HashedRuns(NamedTuple):
    """Hashed word ranges of a batch in text order, from `starts` to `ends` (exclusive)."""

    keys: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Sentences:
    """The sentences of a batch, delimited by `word_offsets` and grouped per text by `offsets`."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts)
        self.bytes, self.byte_offsets = arrays.unpack(texts, np.uint8)
        in_word = (self.bytes != 0x20) & ((self.bytes < 0x09) | (self.bytes > 0x0D))
        continues_word = np.zeros(len(self.bytes) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        line_feeds = np.flatnonzero(self.bytes == 0x0A)
        self.begins_line = np.zeros(len(self.word_starts) + 1, bool)
        self.begins_line[np.searchsorted(self.word_starts, line_feeds)] = True
        self.begins_line[self.words.offsets] = True
        is_last = pc.match_substring_regex(self.words.vocabulary, _LAST_WORD)
        follows_last = np.append(
            True, is_last.to_numpy(zero_copy_only=False)[self.words.numbers]
        )
        self.word_offsets = np.flatnonzero(self.begins_line | follows_last)
        self.offsets = np.searchsorted(self.word_offsets, self.words.offsets)
        self.owners = arrays.owners(self.offsets)

    def span_ends(self, spans: SpanConfig) -> np.ndarray:
        """Return each span's exclusive end sentence index, past its text's end if incomplete."""
        starts = np.arange(len(self.owners))

        def find_ends(n_words: int) -> np.ndarray:
            return np.searchsorted(
                self.word_offsets, self.word_offsets[starts] + n_words
            )

        return (starts + spans.sentences).clip(
            find_ends(spans.min_words), find_ends(spans.enough_words)
        )

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Return the texts with the words in `drop_mask` removed.

        Each run of words is removed with its trailing whitespace. If it ends a line that it did not
        start, its leading whitespace is removed instead. If it ends the text, both are removed.
        """
        word_doc_indices = arrays.owners(self.words.offsets)
        runs = arrays.run_offsets(
            arrays.run_starts(drop_mask) | arrays.run_starts(word_doc_indices)
        )
        first = runs[:-1][drop_mask[runs[:-1]]]
        end = runs[1:][drop_mask[runs[:-1]]]
        doc_indices = word_doc_indices[first]
        ends_text = end == self.words.offsets[doc_indices + 1]
        trim_leading = ends_text | (self.begins_line[end] & ~self.begins_line[first])
        prev_ends = np.maximum(
            np.append(0, self.word_ends)[first], self.byte_offsets[doc_indices]
        )
        next_starts = np.append(self.word_starts, len(self.bytes))[end]
        next_starts = np.minimum(next_starts, self.byte_offsets[doc_indices + 1])
        starts = np.where(trim_leading, prev_ends, self.word_starts[first])
        stops = np.where(
            trim_leading & ~ends_text, self.word_ends[end - 1], next_starts
        )

        bounds = np.concatenate(
            [[0], np.column_stack([starts, stops]).ravel(), [len(self.bytes)]]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        lengths = np.diff(self.byte_offsets)
        np.subtract.at(lengths, doc_indices, stops - starts)
        return arrays.pack(
            self.bytes[keep_mask], arrays.lengths_to_offsets(lengths)
        ).view(pa.string())


def _hash_spans(spans: SpanConfig, batch: pa.RecordBatch) -> tasks.Columns:
    sentences = _Sentences(batch["text"])
    hashes = sentences.words.folded_hashes()
    offsets = sentences.words.offsets
    sentence_spans = _sentence_spans(sentences, hashes, spans)
    keys, starts, ends = map(
        np.concatenate, zip(sentence_spans, _word_runs(hashes, offsets, spans))
    )
    doc_indices = np.searchsorted(offsets, starts, side="right") - 1
    return {
        "span": keys.view(np.int64),
        "doc_id": batch["doc_id"].take(doc_indices),
        "start": starts - offsets[doc_indices],
        "length": ends - starts,
        "is_first_in_text": first_occurrence_mask(keys, doc_indices),
    }


def _sentence_spans(
    sentences: _Sentences, word_hashes: np.ndarray, spans: SpanConfig
) -> _HashedRuns:
    sentence_hashes = arrays.sequence_hashes(word_hashes, sentences.word_offsets)
    ends = sentences.span_ends(spans)
    starts = np.flatnonzero(ends <= sentences.offsets[sentences.owners + 1])
    offsets = arrays.lengths_to_offsets(ends[starts] - starts)
    sentence_indices = starts[arrays.owners(offsets)] + arrays.positions_in_sequence(
        offsets
    )
    keys = arrays.sequence_hashes(sentence_hashes[sentence_indices], offsets)
    return _HashedRuns(
        keys, sentences.word_offsets[starts], sentences.word_offsets[ends[starts]]
    )


def _word_runs(
    word_hashes: np.ndarray, offsets: np.ndarray, spans: SpanConfig
) -> _HashedRuns:
    """Select the minimum-hash n-gram of length `enough_words` in each `passage_words` window."""
    n_words = len(word_hashes)
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    window_starts = np.flatnonzero(
        np.arange(n_words) + spans.passage_words <= text_ends
    )
    if not len(window_starts):
        return _HashedRuns(word_hashes[:0], window_starts, window_starts)

    keys, _, _ = window_hashes(word_hashes, np.array([0, n_words]), spans.enough_words)
    candidates = sliding_window_view(keys, spans.passage_words - spans.enough_words + 1)
    starts = window_starts + candidates[window_starts].argmin(axis=1)
    starts = starts[arrays.run_starts(starts)]
    return _HashedRuns(keys[starts], starts, starts + spans.enough_words)


def _remove_spans(batch: pa.RecordBatch) -> tasks.Columns:
    sentences = _Sentences(batch["text"])
    offsets = sentences.words.offsets
    duplicates = batch["_repeats"].flatten()
    n_duplicates = pc.list_value_length(batch["_repeats"]).fill_null(0).to_numpy()
    starts = duplicates.field("start").to_numpy() + np.repeat(
        offsets[:-1], n_duplicates
    )
    drop_mask = arrays.range_coverage_mask(
        starts, starts + duplicates.field("length").to_numpy(), offsets[-1]
    )
    n_removed_words = arrays.sequence_sums(drop_mask, sentences.word_offsets)
    return tasks.batch_to_columns(batch) | {
        "text": sentences.without(drop_mask),
        "n_sentences": np.diff(sentences.offsets),
        "n_removed": arrays.sequence_sums(n_removed_words > 0, sentences.offsets),
        "removed_words": arrays.sequence_sums(n_removed_words, sentences.offsets),
    }

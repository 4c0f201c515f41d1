"""Score documents with an n-gram language model stored in log-frequency Bloom filters.

All training n-grams are counted, without pruning. The filters store only quantised counts, at about
two bytes per n-gram, so the model is small enough to send to the executors. Probabilities come from
repeated membership queries; documents are never exploded into token rows.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from curbside.llm import arrays, tasks
from curbside.llm.frames import documents
from curbside.llm.frequency_filter import TYPICAL_COUNTS, LogFrequencyFilter
from curbside.llm.perfect_hash import CountTable
from curbside.llm.shards import ShardedTable, truncate_keys
from curbside.llm.text import Words, hash_strings

# End-of-text token, also used as the start-of-text context. It cannot collide with a word.
_BOUNDARY = "\n"

# The lowest bit of a key is set for unigrams and clear for higher-order n-grams.
_IS_TOKEN = np.uint64(1)

# Lookup results pack the filter level into the lowest byte and the exact unigram count above it.
_LEVEL_BITS = 8


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating each n-gram order with the next lower order.

    A context seen c times gets the weight `max_weight * c / (c + half_weight_count)`.
    """

    max_weight: float = 0.5
    half_weight_count: float = 100.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Tokens are ASCII-lowercased words, followed by an end-of-text token."""

    table: ShardedTable
    order: int
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame, smoothing: Smoothing = Smoothing()) -> DataFrame:
        """Score whole documents, which need not come from the training set.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training) and two log10
        probabilities: `score` under the interpolated model, and the baseline `base_score` under
        exact unigram counts with add-one smoothing.

        Null or empty text is scored as a single end-of-text token. See the package docstring for
        handling of null or duplicate ids, empty inputs and extra columns.
        """
        add_one_total = self.train_tokens + self.distinct_tokens + 1
        prepare_lookup = partial(_prepare_lookup, self.order, add_one_total, smoothing)
        schema = "n_tokens long, n_known long, base_score double, score double"
        return self.table.probe(documents(docs), prepare_lookup, np.int64, schema)


def train_language_model(docs: DataFrame, order: int = 2) -> LanguageModel:
    """Train on all n-grams of up to `order` tokens. With no training data, every text scores 0."""
    if order < 1:
        raise ValueError("order must be positive")
    table = ShardedTable.of_counts(
        documents(docs).select("text"),
        lambda batch: np.concatenate(_hash_ngrams(batch, order)[0]),
        _ModelShard,
        keys_per_word=max(order - 1, 1),
        totals=("train_tokens", "distinct_tokens"),
    )
    return LanguageModel(table, order, **table.totals)


class _ModelShard:
    """The log-frequency Bloom filter and exact unigram counts for a range of keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        unigram_indices = np.flatnonzero(keys & _IS_TOKEN)
        self._filter = LogFrequencyFilter(keys, counts)
        self._token_counts = CountTable(keys[unigram_indices], counts[unigram_indices])
        self.train_tokens = int(counts[unigram_indices].sum())
        self.distinct_tokens = len(unigram_indices)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        keys = truncate_keys(keys)
        unigram_indices = np.flatnonzero(keys & _IS_TOKEN)
        results = self._filter.lookup(keys).astype(np.int64)
        results[unigram_indices] |= (
            self._token_counts.lookup(keys[unigram_indices]) << _LEVEL_BITS
        )
        return results


def _hash_ngrams(
    batch: pa.RecordBatch, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the keys of the n-grams ending at each token, per order, and the document offsets."""
    words = Words(batch["text"])
    boundary = hash_strings(pa.array([_BOUNDARY]))[0]
    hashes = hash_strings(pc.ascii_lower(words.vocabulary))[words.numbers]
    tokens = np.insert(hashes, words.offsets[1:], boundary)
    offsets = words.offsets + np.arange(len(words.offsets))
    keys = [tokens | _IS_TOKEN]
    for length in range(2, order + 1):
        contexts = _lag(keys[-1], offsets, boundary)
        keys.append(
            arrays.hash_integers(arrays.extend_hash(contexts, tokens), length)
            & ~_IS_TOKEN
        )
    return keys, offsets


def _lag(values: np.ndarray, offsets: np.ndarray, fill_value) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _prepare_lookup(
    order: int, add_one_total: int, smoothing: Smoothing, batch: pa.RecordBatch
):
    keys, offsets = _hash_ngrams(batch, order)

    def compute_scores(results: np.ndarray) -> tasks.Columns:
        results = results.reshape(order, -1)
        unigram_counts = results[0] >> _LEVEL_BITS
        estimated_counts = TYPICAL_COUNTS[results.astype(np.uint8)]
        probs = _interpolate(estimated_counts, offsets, add_one_total, smoothing)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": arrays.sequence_sums(unigram_counts > 0, offsets),
            "base_score": arrays.sequence_sums(
                np.log10((unigram_counts + 1) / add_one_total), offsets, float
            ),
            "score": arrays.sequence_sums(np.log10(probs), offsets, float),
        }

    return np.concatenate(keys), compute_scores


def _interpolate(
    estimated_counts: np.ndarray,
    offsets: np.ndarray,
    add_one_total: int,
    smoothing: Smoothing,
) -> np.ndarray:
    """Compute each token's interpolated probability from one row of estimated counts per order."""
    ngram_counts = estimated_counts[0]
    n_train_docs = ngram_counts[-1]
    probs = np.minimum((ngram_counts + 1) / add_one_total, 1)
    for counts in estimated_counts[1:]:
        context_counts = _lag(ngram_counts, offsets, n_train_docs)
        # Cap each n-gram's count at its prefix and suffix counts to remove many false positives.
        ngram_counts = np.minimum(counts, np.minimum(context_counts, ngram_counts))
        weights = (
            smoothing.max_weight
            * context_counts
            / (context_counts + smoothing.half_weight_count)
        )
        probs = (
            weights * ngram_counts / np.maximum(context_counts, 1)
            + (1 - weights) * probs
        )
    return probs

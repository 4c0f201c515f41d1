"""Tests for executor-side helpers against plain Python reference implementations."""

import pickle
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbside.llm import arrays
from curbside.llm.frequency_filter import TYPICAL_COUNTS, LogFrequencyFilter, quantise
from curbside.llm.linking import spanning_edges
from curbside.llm.perfect_hash import CountTable, MinimalPerfectHash
from curbside.llm.text import WORD, Lines, Words
from curbside.llm.weighted_sampling import WeightedSampler
from tests.llm.corpora import reference_components

deterministic = settings(deadline=None, derandomize=True, database=None)
texts = st.lists(st.text("ab é\t\n\r\x0b\x0c\x1c\x85 "), min_size=2)


def make_keys(count: int, seed: int = 0) -> np.ndarray:
    return arrays.hash_integers(np.arange(count) + (seed << 40))


@deterministic
@given(texts)
def test_word_tokenization_matches_regex(strings):
    words = Words(pa.array(strings).slice(1))
    tokens = words.vocabulary.take(words.numbers).to_pylist()
    actual = [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]
    assert actual == [re.findall(WORD, string) for string in strings[1:]]


@deterministic
@given(texts)
def test_line_split_and_join_round_trip(strings):
    lines = Lines(pa.array(strings).slice(1))
    assert lines.without(np.zeros(len(lines.strings), bool)).to_pylist() == strings[1:]


@deterministic
@given(st.lists(st.lists(st.integers(0, 2**32 - 1)), min_size=1))
def test_pack_unpack_round_trip_on_sliced_array(sequences):
    offsets = arrays.lengths_to_offsets(
        np.array([len(sequence) for sequence in sequences])
    )
    packed = arrays.pack(np.array(sum(sequences, []), np.uint32), offsets)
    values, offsets = arrays.unpack(packed.slice(1), np.uint32)
    assert values.tolist() == sum(sequences[1:], [])
    assert arrays.sequence_sums(values, offsets).tolist() == [
        sum(sequence) for sequence in sequences[1:]
    ]


@deterministic
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)))
def test_argsort_hashes_matches_stable_sort(values):
    hashes = np.array(values, np.uint64)
    assert np.array_equal(
        arrays.argsort_hashes(hashes), np.argsort(hashes, kind="stable")
    )


@pytest.mark.parametrize("count", [0, 1, 2, 63, 64, 65, 100_000])
def test_minimal_perfect_hash_assigns_contiguous_slots(count):
    keys = make_keys(count)
    perfect_hash = MinimalPerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * len(pickle.dumps(perfect_hash)) < 5.5 * count + 8_000


def test_minimal_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        MinimalPerfectHash(np.array([7, 7], np.uint64))


@pytest.mark.parametrize("count", [0, 50_000])
def test_count_table_is_exact_and_returns_zero_for_unknown_keys(count):
    counts = np.arange(count) ** 3 + 1
    table = CountTable(make_keys(count), counts)
    assert np.array_equal(table.lookup(make_keys(count)), counts)
    assert not table.lookup(make_keys(200_000, seed=1)).any()


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    counts = np.random.default_rng(0).zipf(2.0, 100_000)
    frequency_filter = LogFrequencyFilter(make_keys(len(counts)), counts)
    errors = frequency_filter.lookup(make_keys(len(counts))) - quantise(counts)
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.015
    assert (frequency_filter.lookup(make_keys(100_000, seed=1)) > 0).mean() < 0.015
    assert np.abs(np.log2(TYPICAL_COUNTS[quantise(counts)] / counts)).max() <= 0.5


@pytest.mark.parametrize(
    ("size", "spread"), [(5, 0.5), (300, 0.1), (300, 1.0), (1500, 0.4)]
)
def test_sample_match_rate_approximates_weighted_jaccard(size, spread):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(4000, 0)
    elements = make_keys(size)
    weights_a = rng.lognormal(size=size)
    weights_b = (
        weights_a * rng.lognormal(sigma=spread, size=size) * (np.arange(size) % 7 > 0)
    )
    is_positive = weights_b > 0
    matches = sampler.sample(elements, weights_a) == sampler.sample(
        elements[is_positive], weights_b[is_positive]
    )
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert matches.mean() == pytest.approx(jaccard, abs=0.03)


@deterministic
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_spanning_edges_map_nodes_to_component_minimum(edges):
    nodes, roots = spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = reference_components(range(-20, 21), edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected.items() if node != root
    }

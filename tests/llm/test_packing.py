"""Tests that bin completion matches exhaustive search and sequence packing round-trips exactly."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from curbside.llm import tokens
from curbside.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from curbside.llm.packing import TokenizerConfig, assemble_sequences, pack_documents
from curbside.llm.queries import packed_pieces, get_word_tokenizer_config
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_texts,
)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count, using bitmask DP to minimize (bins, last bin load) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(sizes)):
        predecessors = [
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (
                    (num_bins, load + size)
                    if load + size <= capacity
                    else (num_bins + 1, size)
                )
                for (num_bins, load), size in predecessors
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(size for bin_ in bins for size in bin_) == sorted(sizes)
    assert all(0 < sum(bin_) <= capacity for bin_ in bins)


def byte_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_completed_search_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([1, 10, 21, 100])
        low, high = rng.choice([(1, capacity), (capacity // 5 + 1, capacity // 2 + 1)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(0, 11))]
        bins = complete_bins(sizes, capacity, 10**6)
        optimum = optimal_bin_count(sizes, capacity)
        assert_valid_packing(bins, sizes, capacity)
        assert len(bins) == optimum
        assert not sizes or bin_count_lower_bound(sizes, capacity) <= optimum
        num_improved += optimum < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 3


@pytest.mark.parametrize("steps", [0, 50, 5_000, 300_000])
def test_search_returns_best_packing_found_at_step_limit(steps):
    rng = random.Random(2)
    sizes = [rng.randint(400, 1100) for _ in range(3000)]
    bins = complete_bins(sizes, 2048, steps)
    assert_valid_packing(bins, sizes, 2048)
    assert len(bins) <= len(best_fit_decreasing(sizes, 2048)) - (steps == 300_000)


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 700)
    path = get_word_tokenizer_config().path
    rng = random.Random(3)
    word_encoder = tokens.WordEncoder(path)
    text_encoder = tokens.Encoder(path)
    alphabet = "aAJΣς́̌'st1~.! \t\n  가"
    for seed in range(6):
        fuzz_texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 40))) for _ in range(50)
        ]
        batch = pa.array(
            [
                *fuzz_texts,
                random_text(seed % 2, 400),
                *filter(None, EDGE_CASE_TEXTS[:6]),
            ]
        )
        assert all(
            map(np.array_equal, word_encoder.encode(batch), text_encoder.encode(batch))
        )


def test_word_encoder_rejects_tokenizer_that_encodes_whitespace():
    with pytest.raises(ValueError, match="white space"):
        tokens.WordEncoder(byte_tokenizer_path())


def test_packs_every_token_once_with_near_optimal_sequence_count(spark, data_dir):
    tokenizer = Tokenizer.from_file(get_word_tokenizer_config().path)
    expected = []
    for doc_id, text in read_texts(data_dir).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))

    rows = packed_pieces(spark, data_dir).orderBy("offset").collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = defaultdict(int)
    for row in rows:
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert (
        len(sequence_lengths)
        <= bin_count_lower_bound([row.length for row in rows], 2048) + 1
    )


def test_sequences_preserve_all_rows_across_groups(spark, as_if_huge):
    rows = [(i % 30 or None, random_text(i, i % 12) or None) for i in range(90)]
    tokenizer = Tokenizer.from_file(byte_tokenizer_path())
    packed_df = pack_documents(
        make_documents_df(spark, rows),
        TokenizerConfig(byte_tokenizer_path(), 50256),
        64,
        25,
    )
    actual = []
    for sequence in assemble_sequences(packed_df).collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        chunks = np.split(token_ids, sequence.offsets[1:])
        assert len(token_ids) <= 64
        assert sequence.offsets == list(accumulate(map(len, chunks[:-1]), initial=0))
        actual += [
            (doc_id, chunk.tolist()) for doc_id, chunk in zip(sequence.doc_ids, chunks)
        ]
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 50256]) for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

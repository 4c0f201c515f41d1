"""Tests for language model scoring against exact n-gram counts and on held-out text."""

import math
import random
import re
import shutil
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbside.llm.definitions import BASE_SCORES_SQL
from curbside.llm.lm_scoring import Smoothing, train_language_model
from curbside.llm.queries import language_model_scores
from curbside.llm.text import WORD
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import collect_by_id, make_documents_df, read_texts


def exact_scores(
    training_texts: list[str], texts: dict, order: int, smoothing: Smoothing
) -> dict:
    def extract_ngrams(text):
        tokens = [None] * (order - 1) + re.findall(WORD, text) + [""]
        return zip(*(tokens[offset:] for offset in range(order)))

    training_ngrams = [
        ngram for text in training_texts for ngram in extract_ngrams(text)
    ]
    counts = Counter(
        ngram[start:] for ngram in training_ngrams for start in range(order)
    )
    context_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
    total = context_counts[()] + sum(len(ngram) == 1 for ngram in counts) + 1

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 1) / total
        context_count = context_counts[ngram[:-1]]
        weight = (
            smoothing.max_weight
            * context_count
            / (context_count + smoothing.half_weight_count)
        )
        return weight * counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * probability(ngram[1:])

    return {
        key: sum(math.log10(probability(ngram)) for ngram in extract_ngrams(texts[key]))
        for key in texts
    }


def generate_markov_text(seed: int) -> str:
    """Generate text from a Markov chain in which each word has only three possible successors."""
    rng, words = random.Random(seed), [0]
    for _ in range(200):
        words.append((7 * words[-1] + rng.choice([1, 1, 1, 2, 5])) % 41)
    return " ".join(f"w{word}" for word in words)


def test_base_scores_match_sql_and_context_improves_held_out_scores(
    spark, data_dir, tmp_path, any_size
):
    ids = list(read_texts(data_dir))
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    shutil.copytree(data_dir, tmp_path, dirs_exist_ok=True)
    pq.write_table(
        pa.table({"doc_id": ids, "held_out": held_out}), tmp_path / "folds.parquet"
    )

    scores = language_model_scores(spark, data_dir).toArrow()
    assert_same_rows(scores.drop_columns("score"), run_sql(tmp_path, BASE_SCORES_SQL))
    rows = scores.to_pylist()
    assert all(-math.inf < row["score"] < 0 for row in rows)
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_count_scores(spark, order):
    training_texts = [generate_markov_text(seed) for seed in range(60)]
    fluent_text = generate_markov_text(99)
    texts = {
        0: fluent_text,
        1: " ".join(sorted(fluent_text.split())),
        2: "never seen " * 100,
    }
    model = train_language_model(
        make_documents_df(spark, enumerate(training_texts)), order
    )
    scores = collect_by_id(model.score(make_documents_df(spark, texts)), "score")
    assert scores == pytest.approx(
        exact_scores(training_texts, texts, order, Smoothing()), rel=0.08
    )
    assert scores[2] < scores[1] <= scores[0] + (1e-9 if order == 1 else -100)


def test_scores_are_zero_for_empty_training_set(spark):
    model = train_language_model(make_documents_df(spark, {}))
    scores_df = model.score(make_documents_df(spark, {1: "two words", 2: None}))
    assert collect_by_id(scores_df, *scores_df.columns[1:]) == {
        1: (3, 0, 0.0, 0.0),
        2: (1, 0, 0.0, 0.0),
    }

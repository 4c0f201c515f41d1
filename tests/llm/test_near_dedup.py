"""Classes of near duplicates against a comparison of all pairs."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from curbside.llm import near_dedup
from curbside.llm.near_dedup import SimilarityConfig, find_near_duplicates
from curbside.llm.queries import near_duplicate_classes
from curbside.llm.text import WORD
from tests.llm.corpora import (
    collect_by_id,
    reference_components,
    make_documents_df,
    random_text,
    read_texts,
)


def brute_force_dedup(texts: dict[int, str], threshold: float = 0.8) -> dict[int, int]:
    inverted_index = defaultdict(dict)
    for doc_id, text in texts.items():
        words = re.findall(WORD, text.lower())
        shingles = (
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle, count in Counter(shingles).items():
            inverted_index[shingle][doc_id] = 1 + math.log(count)
    totals, overlaps = Counter(), Counter()
    for postings in inverted_index.values():
        idf = 1 + math.log(len(texts) / len(postings)) / math.log(len(texts))
        totals.update({doc_id: tf * idf for doc_id, tf in postings.items()})
        for left_id, right_id in combinations(postings, 2):
            overlaps[left_id, right_id] += (
                min(postings[left_id], postings[right_id]) * idf
            )
    edges = [
        (left_id, right_id)
        for (left_id, right_id), overlap in overlaps.items()
        if overlap >= threshold * (totals[left_id] + totals[right_id] - overlap)
    ]
    return reference_components(texts, edges)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_matches_brute_force_on_sample_documents(spark, data_dir):
    expected = brute_force_dedup(read_texts(data_dir))
    assert len(expected) - len(set(expected.values())) > 80
    actual = collect_by_id(near_duplicate_classes(spark, data_dir), "class_id", "kept")
    assert actual == {
        doc_id: (root, root == doc_id) for doc_id, root in expected.items()
    }


def test_distinguishes_large_clusters_chains_and_near_misses(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 20_000)
    original = random_text(1, 300)
    template = random_text(2, 100)
    texts = [original] * 30 + [
        apply_random_edits(original, seed, 1 + seed % 12) for seed in range(120)
    ]
    texts += [
        f"{template} {random_text(100 + seed // 2, 18)} end{seed}" for seed in range(60)
    ]
    texts.append(random_text(3, 200))
    for seed in range(25):
        texts.append(apply_random_edits(texts[-1], 1000 + seed, 2))
    random.Random(4).shuffle(texts)

    expected = brute_force_dedup(dict(enumerate(texts)))
    size_counts = Counter(Counter(expected.values()).values())
    assert (
        size_counts[1] > 20
        and size_counts[2] == 30
        and size_counts[26] == 1
        and max(size_counts) > 50
    )
    assert (
        collect_by_id(
            find_near_duplicates(make_documents_df(spark, enumerate(texts))), "class_id"
        )
        == expected
    )


def test_short_texts_form_one_shingle_and_threshold_is_inclusive(spark):
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "Two words",
        5: "two\tWORDS ",
        6: "two",
        7: "words two",
    }
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(threshold=1.0)
    )
    assert collect_by_id(result_df, "class_id") == {
        1: 1,
        2: 1,
        3: 1,
        4: 4,
        5: 4,
        6: 6,
        7: 7,
    }


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)

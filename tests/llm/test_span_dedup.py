"""Tests for span deduplication, using a sequential reference implementation and handwritten cases."""

import re
from itertools import product

from curbside.llm.queries import deduplicated_spans
from curbside.llm.span_dedup import SpanConfig, dedup_spans
from curbside.llm.text import WORD
from curbside.sources.datasets import read_dataset
from tests.llm.corpora import collect_by_id, make_documents_df, random_text, read_texts


def tokenize_sentences(text: str) -> list[list[str]]:
    sentences = []
    for line in text.split("\n"):
        sentences.append([])
        for word in re.findall(WORD, line):
            sentences[-1].append(word)
            if re.search(r"[.!?…。！？][\W_]*$", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def brute_force_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id in sorted(texts):
        sentences, removed_indices = tokenize_sentences(texts[doc_id]), set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                n_words = sum(map(len, sentences[start:end]))
                if n_words >= 40 or (n_words >= 20 and end - start >= 3):
                    span = tuple(
                        " ".join(sentence).lower() for sentence in sentences[start:end]
                    )
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
                    break
        retained_words = [
            word
            for n, words in enumerate(sentences)
            if n not in removed_indices
            for word in words
        ]
        results[doc_id] = (
            retained_words,
            len(sentences),
            len(removed_indices),
            sum(map(len, sentences)) - len(retained_words),
        )
    return results


def test_sentence_span_dedup_matches_brute_force(spark, data_dir, any_size):
    texts = read_texts(data_dir)
    sentence_only_config = SpanConfig(passage_words=10**9)
    result_df = dedup_spans(
        read_dataset(spark, data_dir, "documents"), sentence_only_config
    )
    actual = collect_by_id(
        result_df, "text", "n_sentences", "n_removed", "removed_words"
    )
    tokenized = {
        doc_id: (re.findall(WORD, text), *counts)
        for doc_id, (text, *counts) in actual.items()
    }
    assert tokenized == brute_force_dedup(texts)
    unchanged_ids = [
        doc_id for doc_id, (_, _, n_removed, _) in actual.items() if not n_removed
    ]
    assert 500 < len(unchanged_ids) < len(texts) - 100
    assert all(actual[doc_id][0] == texts[doc_id] for doc_id in unchanged_ids)


def find_docs_with_duplicate_spans(
    texts: dict[int, str], n_words: int, verbatim: bool
) -> set[int]:
    seen, matching_ids = set(), set()
    for doc_id, text in sorted(texts.items()):
        text = text if verbatim else " ".join(re.findall(WORD, text.lower()))
        words = list(re.finditer(WORD, text))
        for first, last in zip(words, words[n_words - 1 :]):
            passage = text[first.start() : last.end()]
            if passage in seen:
                matching_ids.add(doc_id)
            seen.add(passage)
    return matching_ids


def test_removes_all_long_duplicate_spans_without_false_positives(spark, data_dir):
    texts = read_texts(data_dir)
    removed_words = collect_by_id(deduplicated_spans(spark, data_dir), "removed_words")
    sentence_baseline = {
        doc_id: n_words for doc_id, (*_, n_words) in brute_force_dedup(texts).items()
    }
    assert all(
        removed_words[doc_id] >= n_words
        for doc_id, n_words in sentence_baseline.items()
    )
    assert all(
        removed_words[doc_id]
        for doc_id in find_docs_with_duplicate_spans(texts, 51, verbatim=True)
    )
    extra_removal_ids = {
        doc_id
        for doc_id, n_words in sentence_baseline.items()
        if removed_words[doc_id] > n_words
    }
    assert extra_removal_ids and extra_removal_ids <= find_docs_with_duplicate_spans(
        texts, 40, verbatim=False
    )


def test_removes_mid_sentence_duplicates_and_preserves_surrounding_text(spark):
    texts, unique_words = {}, {}
    for case, (n_words, sentence_words) in enumerate(
        product((51, 60, 300), (7, 18, 30, 45, 999))
    ):
        punctuation = [
            "." if n % sentence_words == sentence_words - 1 else ""
            for n in range(n_words)
        ]
        passage = [f"shared{case}x{n}{mark}" for n, mark in enumerate(punctuation)]
        for doc_id in (2 * case, 2 * case + 1):
            unique_words[doc_id] = [f"own{doc_id}x{n}" for n in range(70)]
            texts[doc_id] = " ".join(
                unique_words[doc_id][:doc_id] + passage + unique_words[doc_id][doc_id:]
            )
    for doc_id, text in collect_by_id(
        dedup_spans(make_documents_df(spark, texts)), "text"
    ).items():
        if doc_id % 2 == 0:
            assert text == texts[doc_id]
        else:
            assert re.findall(r"own\S+", text) == unique_words[doc_id]
            assert text.count("shared") < 51


def test_removes_duplicates_with_different_line_breaks(spark):
    words = [f"shared{n}" for n in range(300)]
    texts = {}
    for doc_id, (n_words, width) in enumerate(
        [(300, 8), (300, 11), (300, 300), (51, 5)]
    ):
        lines = [
            " ".join(words[:n_words][n : n + width]) for n in range(0, n_words, width)
        ]
        texts[doc_id] = "\n".join([f"before{doc_id}", *lines, f"after{doc_id}"])
    actual = collect_by_id(dedup_spans(make_documents_df(spark, texts)), "text")
    assert actual.pop(0) == texts[0]
    for doc_id, text in actual.items():
        assert text.count("shared") <= 2 * (51 - 40)
        assert text.startswith(f"before{doc_id}") and text.endswith(f"after{doc_id}")


def test_preserves_spacing_and_line_breaks_in_retained_text(spark):
    texts = {
        1: "A b. C d!",
        2: " Own. a B.\nc  d! More.\n",
        3: "Three. A b. C d!\n\nNext line.",
        4: "Four.\nA b. C d!\nOther line.",
        5: "Five.\n A b. C d!\n",
        6: "A b. C d! Own.",
        7: " A b. C d! ",
        8: "A b. Own. C d!",
        9: 'X y. "Z é." X y. "Z é."',
    }
    assert collect_by_id(
        dedup_spans(make_documents_df(spark, texts), SpanConfig(2, 4, 10)), "text"
    ) == texts | {
        2: " Own. More.\n",
        3: "Three.\n\nNext line.",
        4: "Four.\nOther line.",
        5: "Five.",
        6: "Own.",
        7: "",
        9: 'X y. "Z é."',
    }


def test_removes_long_duplicate_passage_regardless_of_sentence_count(spark):
    passages = [
        random_text(1, 51),
        f"{random_text(2, 25)}. {random_text(3, 26)}.",
        "Yes. No. Maybe.",
    ]
    texts = {
        n: f"{random_text(10 + n, 30)}.\n{passages[n // 2]}\n{random_text(20 + n, 30)}."
        for n in range(6)
    }
    removed_words = collect_by_id(
        dedup_spans(make_documents_df(spark, texts)), "removed_words"
    )
    assert removed_words == {0: 0, 1: 51, 2: 0, 3: 51, 4: 0, 5: 0}

"""Tests that source targets match iterative redistribution and sources are interleaved evenly."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from curbside.llm.mixing import mix_sources
from curbside.llm.queries import source_mix, source_weight
from curbside.llm.text import WORD
from curbside.sessions import use_default_settings
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import collect_by_id, make_documents_df, read_texts

SOURCES = {
    "B": (40, 9),
    "a": (1, 3),
    "b": (300, 20),
    "é": (6, 30),
    "ü": (2, 0),
    None: (50, 7),
}
ROWS = [
    (
        1000 * source_index + doc_index,
        "word " * (size and size + doc_index % 5),
        None,
        source,
    )
    for source_index, (source, (num_docs, size)) in enumerate(SOURCES.items())
    for doc_index in range(num_docs)
]


def expected_target_sizes(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        rate = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        sources_over_cap = [
            source for source in weights if weights[source] * rate > 3 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: weight * rate for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = expected_target_sizes(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_sizes[row.source] - row.target) <= 0.5
        epochs = round(row.target) / (row.source_size or 1)
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(make_documents_df(spark, ROWS), source_weight(), block_size=8)


def test_meets_source_targets_on_sample_documents(spark, data_dir):
    result_df = source_mix(spark, data_dir)
    rows = result_df.collect()
    sizes = {
        doc_id: len(re.findall(WORD, text))
        for doc_id, text in read_texts(data_dir).items()
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert_meets_targets(rows)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )


def test_redistributes_excess_budget_from_small_sources(mix):
    rows = mix.usage().collect()
    assert_meets_targets(rows)
    assert {row.source for row in rows if row.size and row.taken == 3 * row.size} >= {
        "a",
        "é",
    }


def test_slots_are_full_and_every_prefix_matches_target_proportions(mix):
    slot_sizes = Counter()
    slot_sources = {}
    read_offsets = defaultdict(int)
    for segment in mix.segments.orderBy("slot", "offset").collect():
        assert segment.offset == slot_sizes[segment.slot]
        assert segment.start == read_offsets[segment.doc_id, segment.epoch]
        assert slot_sources.setdefault(segment.slot, segment.source) == segment.source
        slot_sizes[segment.slot] += segment.length
        read_offsets[segment.doc_id, segment.epoch] += segment.length
    assert list(slot_sources) == list(range(len(slot_sources)))
    assert sum(size != 8 for size in slot_sizes.values()) <= len(SOURCES)

    totals = Counter(slot_sources.values())
    running_counts = Counter()
    for slot, source in slot_sources.items():
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source] - totals[source] * (slot + 1) / len(slot_sources)
            )
            < 4
        )


def test_order_depends_only_on_seed(spark, mix, as_if_huge):
    shuffled_df = make_documents_df(spark, ROWS[::-1]).repartition(5)
    for seed in (0, 1):
        rerun = mix_sources(shuffled_df, source_weight(), block_size=8, seed=seed)
        assert (
            collect_sorted_rows(rerun.segments) == collect_sorted_rows(mix.segments)
        ) == (seed == 0)


def test_excludes_sources_without_positive_weight_even_if_budget_is_unmet(spark):
    docs_df = make_documents_df(
        spark, [(i, "one two", None, source) for i, source in enumerate("abc")]
    )
    weight = expr("CASE source WHEN 'a' THEN 1 WHEN 'b' THEN -1 END")
    usage_df = mix_sources(docs_df, weight, budget_share=10, max_epochs=2).usage()
    assert collect_by_id(usage_df, "target", "taken") == {
        0: (4.0, 4),
        1: (0.0, 0),
        2: (0.0, 0),
    }


def test_meets_targets_for_many_sources_across_partitions(spark):
    rows = [
        (i, "word " * (1 + i * i % 97 // (1 + i % 9)), None, f"h{i % 700}")
        for i in range(900)
    ]
    with use_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = mix_sources(
            make_documents_df(spark, [*rows, (-1, "no source")]),
            source_weight(),
            block_size=8,
        )
        assert_meets_targets(mix.usage().collect())
        slots = mix.segments.select("slot", "source").distinct().collect()
    assert sorted(row.slot for row in slots) == list(range(len(slots)))


def test_redistributes_excess_to_tiny_weight_and_excludes_nan_weight(spark):
    texts = {"a": "one", "b": "word " * 20, "c": "word " * 9}
    docs_df = make_documents_df(
        spark,
        [(i, text, None, source) for i, (source, text) in enumerate(texts.items())],
    )
    weight = expr(
        "CASE source WHEN 'a' THEN 1e12 WHEN 'b' THEN 1e-9 ELSE double('NaN') END"
    )
    assert collect_by_id(mix_sources(docs_df, weight).usage(), "taken") == {
        0: 3,
        1: 27,
        2: 0,
    }

"""Tests for how operators handle null and duplicate IDs, extra columns and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from curbside.llm.licenses import scan_licenses
from curbside.llm.line_dedup import dedup_lines
from curbside.llm.lm_scoring import train_language_model
from curbside.llm.mixing import mix_sources
from curbside.llm.near_dedup import find_near_duplicates
from curbside.llm.quality import apply_quality_rules
from curbside.llm.span_dedup import dedup_spans
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text

OPERATORS = {
    "licenses": scan_licenses,
    "lines": dedup_lines,
    "mixing": lambda docs_df: mix_sources(docs_df, lit(1)).usage(),
    "near duplicates": find_near_duplicates,
    "quality": apply_quality_rules,
    "scoring": lambda docs_df: train_language_model(docs_df).score(docs_df),
    "spans": dedup_spans,
}

CONFLICTING_COLUMNS = """kept size weight key node root digest span first score n_words n_lines n_removed own
    taken target shard block epoch class_id license _block _host _rows _repeats""".split()

VALID_ROWS = list(
    enumerate([*EDGE_CASE_TEXTS, random_text(1, 300_000), *[random_text(2, 60)] * 6])
)
INVALID_ID_ROWS = [
    (None, random_text(2, 60)),
    VALID_ROWS[-1],
    (VALID_ROWS[-2][0], None),
    VALID_ROWS[0],
]


@pytest.fixture(scope="module")
def results(spark):
    """Return a future for each operator and input. Concurrent jobs are faster on tables this small."""
    inputs = {
        "sound": make_documents_df(spark, VALID_ROWS),
        "odd": make_documents_df(spark, INVALID_ID_ROWS + VALID_ROWS).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("clash"))
        ),
        "empty": make_documents_df(spark, []),
    }

    def run_operator(name, kind):
        docs_df = inputs[kind].selectExpr("*", "source AS repo", "lang AS path")
        return OPERATORS[name](docs_df).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            (name, kind): pool.submit(run_operator, name, kind)
            for name in OPERATORS
            for kind in inputs
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_ignores_invalid_rows_and_extra_columns(results, name):
    baseline = results[name, "sound"].result()
    assert sorted(baseline["doc_id"].to_pylist()) == list(range(len(VALID_ROWS)))
    assert collect_sorted_rows(results[name, "odd"].result()) == collect_sorted_rows(
        baseline
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows_with_same_schema(results, name):
    empty_result = results[name, "empty"].result()
    assert (len(empty_result), empty_result.schema) == (
        0,
        results[name, "sound"].result().schema,
    )


@pytest.mark.parametrize(
    ("operator", "own"),
    [
        (dedup_lines, "n_lines"),
        (dedup_spans, "n_sentences"),
        (apply_quality_rules, "n_words"),
    ],
)
def test_preserves_passthrough_columns_unless_names_conflict_with_output(
    spark, operator, own
):
    docs_df = make_documents_df(spark, {1: "word"}).withColumns(
        {"tags": lit(["a"]), own: lit("clash")}
    )
    result_df = operator(docs_df, carry=["tags", "lang", own])
    assert collect_sorted_rows(result_df, "text", "tags", "lang", own) == [
        ("word", ["a"], None, 1)
    ]

"""Tests for quality metrics (against reference SQL) and line thresholds (handwritten cases)."""

from curbside.llm.definitions import BASE_QUALITY_SQL
from curbside.llm.quality import QualityRules, apply_quality_rules
from curbside.llm.queries import quality_verdicts
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import collect_by_id, make_documents_df, random_text


def test_metrics_match_sql_and_few_documents_are_depleted(spark, data_dir, any_size):
    actual = quality_verdicts(spark, data_dir).toArrow()
    expected = run_sql(data_dir, BASE_QUALITY_SQL)
    assert_same_rows(actual.select(expected.column_names), expected)
    rows = actual.to_pylist()
    assert all(
        row["kept"] == (not row["base_failed"] and not row["depleted"]) for row in rows
    )
    assert sum(row["depleted"] and not row["base_failed"] for row in rows) < 0.01 * len(
        rows
    )
    assert sum(row["n_boilerplate_lines"] for row in rows) > 50


def test_removes_per_host_boilerplate_and_rejects_documents_left_too_short(spark):
    def make_footer(page):
        return f"Page {page}  of OUR site" if page % 2 else f" page {page} of our site"

    bodies = {
        doc_id: random_text(doc_id, n_words)
        for doc_id, n_words in enumerate([20, 20, 5, 4, 0])
    }
    rows = [
        (doc_id, f"{text}\n{make_footer(doc_id)}", None, None)
        for doc_id, text in bodies.items()
    ]
    other_host_rows = [
        (10 + n, f"{random_text(10 + n, 9)}\n{make_footer(n)}", None, "small")
        for n in range(2)
    ]
    duplicate_rows = [(20 + n, random_text(20, 9), None, "mirror") for n in range(9)]
    rare_line_rows = [
        (30 + n, random_text(30 + n, 9) + "\nhello" * (n < 3), None, "large")
        for n in range(30)
    ]
    unchanged_rows = other_host_rows + duplicate_rows + rare_line_rows

    rules = QualityRules(max_line_documents=2, max_line_share=0.1, min_words=5)
    result_df = apply_quality_rules(
        make_documents_df(spark, rows + unchanged_rows), rules=rules
    )
    expected = {doc_id: (text, 5, doc_id < 3) for doc_id, text in bodies.items()}
    expected |= {row[0]: (row[1], 0, True) for row in unchanged_rows}
    assert collect_by_id(result_df, "text", "n_boilerplate_words", "kept") == expected


def test_removes_frequent_line_regardless_of_host_size(spark):
    bodies = {doc_id: random_text(doc_id, 5) for doc_id in range(12_000)}
    footer = random_text(20_000, 6)
    line_at_threshold = random_text(20_001, 6)
    texts = bodies | {doc_id: f"{bodies[doc_id]}\n{footer}" for doc_id in range(101)}
    texts |= {
        doc_id: f"{bodies[doc_id]}\n{line_at_threshold}" for doc_id in range(200, 300)
    }
    result_df = apply_quality_rules(make_documents_df(spark, texts))
    expected = {doc_id: (text, False) for doc_id, text in texts.items()}
    expected |= {doc_id: (bodies[doc_id], True) for doc_id in range(101)}
    assert collect_by_id(result_df, "text", "depleted") == expected


def test_base_thresholds_are_inclusive(spark):
    repeated_text = random_text(1, 13)
    texts = {
        1: random_text(2, 50),
        2: random_text(3, 49),
        3: f"{repeated_text} {random_text(4, 26)} {repeated_text}",
        4: f"{repeated_text} {random_text(5, 25)} {repeated_text}",
    }
    result = collect_by_id(
        apply_quality_rules(make_documents_df(spark, texts)), "n_repeat_words", "kept"
    )
    assert result == {1: (0, True), 2: (0, False), 3: (26, True), 4: (26, False)}

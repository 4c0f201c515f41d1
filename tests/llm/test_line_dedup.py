"""Tests for line deduplication against the reference SQL and handwritten cases."""

from curbside.llm.definitions import DEDUPLICATED_LINES_SQL
from curbside.llm.line_dedup import dedup_lines
from curbside.llm.queries import deduplicated_lines
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import collect_by_id, make_documents_df


def test_matches_reference_sql(spark, data_dir, any_size):
    expected = run_sql(data_dir, DEDUPLICATED_LINES_SQL)
    assert sum(expected["n_dropped"].to_pylist()) > 100
    assert_same_rows(deduplicated_lines(spark, data_dir), expected)


def test_drops_only_lines_meeting_min_chars_and_min_documents(spark):
    texts = {
        1: "Café Menu\nshort\nown\n café menu\r",
        2: "\tcafé MENU",
        3: "CAFÉ MENU\nshort\ntwice only\ntwice only\ntwice only",
        4: "short\ntwice only\ncafé menu\n\nCafé menu\n",
        5: None,
    }
    result_df = dedup_lines(
        make_documents_df(spark, texts), min_chars=9, min_documents=3
    )
    assert collect_by_id(result_df, "text", "n_lines", "n_dropped") == {
        1: ("short\nown", 4, 2),
        2: ("", 1, 1),
        3: (texts[3], 5, 0),
        4: (texts[4], 6, 0),
        5: ("", 1, 0),
    }


def test_small_index_lookup_avoids_shuffle(spark, data_dir):
    plan = (
        deduplicated_lines(spark, data_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange" not in plan

"""Tests that each pipeline stage's output is passed to the next stage."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES, run
from curbside.sources.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    make_documents_table,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

COMMON_LINE = random_text(99, 12)
ROWS = [
    *(
        (n, f"{random_text(n, 100)}\n{COMMON_LINE}", "en", "abc"[n % 3])
        for n in range(9)
    ),
    (10, random_text(10, 99) + " one", None, "a"),
    (11, random_text(10, 99) + " other", "en", "b"),
    (12, random_text(12, 10), "en", "a"),
    (13, "buy now please " * 40, "en", None),
    (14, None, None, None),
]


def test_each_stage_processes_previous_stage_output(spark):
    docs_df = make_documents_df(spark, ROWS)
    stage_outputs = []
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df.collect())
    filtered, line_deduped, doc_deduped, mixed, packed = stage_outputs

    for rows in stage_outputs[:-1]:
        assert all(
            list(row.asDict()) == COLUMNS and row.n_chars == len(row.text)
            for row in rows
        )
    assert {row.doc_id for row in filtered} == {*range(9), 10, 11}
    assert [row.doc_id for row in line_deduped if COMMON_LINE in row.text] == [8]
    assert sorted(doc_deduped) == sorted(
        row for row in line_deduped if row.doc_id != 11
    )
    assert set(mixed) <= set(doc_deduped)
    assert Counter(row.source for row in mixed) == {"a": 6, "b": 3, "c": 1}
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)
    assert (
        len({row.sequence_id for row in packed})
        == sum(row.length for row in packed) // 2048 + 1
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, stage):
    rows = [*enumerate(EDGE_CASE_TEXTS, 20), (None, random_text(1, 60)), *ROWS[:1] * 2]
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["kept", "times", "ids"], lit("clash"))
    )
    id_counts = Counter(row.doc_id for row in stage(spark, docs_df, "").collect())
    is_packing = stage is STAGES[-1][1]
    assert (id_counts[None], id_counts[0]) == ((1, 2) if is_packing else (0, 1))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert run(spark, str(tmp_path)).isEmpty()

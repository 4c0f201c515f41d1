"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Ünï cödé ÉÉ éé İ 😀 #*$ <|endoftext|> J̌ ~ ~~ it's 1984\x00\x1f\x85",
    "x" * 70_000,
    " a b c a b c\r\na b c\r\na b c\r\n \n \n",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words that are unlikely to share a 5-gram with any other text."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 7))) for _ in range(num_words)
    )


def make_documents_table(rows: Mapping[int, str | None] | Iterable[tuple]) -> pa.Table:
    """Build an Arrow documents table from an ID-to-text mapping or `(doc_id, text, ...)` tuples."""
    tuples = rows.items() if isinstance(rows, Mapping) else rows
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in tuples], DOCUMENTS
    )


def make_documents_df(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Return `make_documents_table(rows)` as a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(make_documents_table(rows)).coalesce(2)


def write_with_edge_case_texts(input_dir: Path, output_dir: Path) -> Path:
    """Write the input documents plus `EDGE_CASE_TEXTS` (with a null source) to `output_dir`."""
    docs = (
        pq.read_table(input_dir / "documents.parquet")
        .select(DOCUMENTS.names)
        .cast(DOCUMENTS)
    )
    edge_cases = make_documents_table(
        enumerate(EDGE_CASE_TEXTS * 2, -2 * len(EDGE_CASE_TEXTS))
    )
    (output_dir / "documents.parquet").mkdir()
    for index, part in enumerate(
        (docs[:50], pa.concat_tables([edge_cases, docs[50:]]))
    ):
        pq.write_table(part, output_dir / "documents.parquet" / f"{index}.parquet")
    return output_dir


def read_texts(data_dir: Path) -> dict[int, str]:
    """Read document texts keyed by ID, replacing nulls with empty strings."""
    rows = pq.read_table(data_dir / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or a tuple of several, keyed by the first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    roots = {node: node for node in nodes}
    for src, dst in edges:
        new_root, old_root = sorted((roots[src], roots[dst]))
        if new_root != old_root:
            roots = {
                node: new_root if root == old_root else root
                for node, root in roots.items()
            }
    return roots

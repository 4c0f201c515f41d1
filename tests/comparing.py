"""Helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: Path, query: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, using Arrow to keep timestamps timezone-aware."""
    table = _to_arrow(result)
    rows = zip(*(table[column].to_pylist() for column in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, tolerating float error from summation order."""
    table = _to_arrow(actual)
    assert _columns(table) == _columns(expected)
    assert len(table) == len(expected)
    for actual_row, expected_row in zip(
        collect_sorted_rows(table), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> list:
    """Return a key that sorts nulls first and NaN last in each column."""
    return [
        (0,) if value is None else (2,) if _is_nan(value) else (1, value)
        for value in row
    ]


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (_is_nan(found) and _is_nan(wanted)) or math.isclose(
            found, wanted, abs_tol=1e-9
        )
    return found == wanted

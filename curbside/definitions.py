"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each query with an exact result has a `<query>.sql` file next to its code. The statements are
written for clarity rather than for scale, read the input tables as views of the same names, and
serve as both documentation and test oracles.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"^-- include: (\w+) from (\w+)$", re.MULTILINE)


def list_defined_queries() -> set[str]:
    """Return the names of the queries that have a SQL definition."""
    return {
        name
        for name, path in _find_sql_files().items()
        if path.parent.name != "operators"
    }


def load_query_sql(query_name: str) -> str:
    """Load a query's SQL with its includes resolved."""
    return resolve_includes(_read_sql_file(query_name))


def resolve_includes(statement: str) -> str:
    """Prepend the CTEs referenced by `-- include: <file> from <table>` lines in `statement`."""
    ctes = [
        _read_sql_file(name).replace("$source", table)
        for name, table in _INCLUDE.findall(statement)
    ]
    return (
        f"WITH\n{', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _read_sql_file(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}

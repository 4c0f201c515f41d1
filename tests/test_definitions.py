"""Tests that every query with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbside.catalog import QUERIES
from curbside.definitions import list_defined_queries, load_query_sql
from tests.awkward_data import write_edge_case_tables, write_empty_tables
from tests.comparing import assert_same_rows, run_sql

LISTING_REPORTS = ("latest_records", "latest_status_counts", "latest_passenger_counts")


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "recorded":
        return data_root / "sf0.01"
    write_tables = (
        write_edge_case_tables if request.param == "awkward" else write_empty_tables
    )
    return write_tables(tmp_path_factory.mktemp(request.param))


@pytest.fixture(scope="module")
def results(request, spark, many_partitions, data_dir):
    """Return a future per selected query. Concurrent runs are much faster on these small tables."""
    items = [item for item in request.session.items if item.module is request.module]
    query_names = {item.callspec.params["name"] for item in items}

    def run_query(name):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(list_defined_queries()))
def test_query_matches_sql_definition(results, data_dir, name):
    assert_same_rows(results[name].result(), run_sql(data_dir, load_query_sql(name)))


@pytest.mark.parametrize("name", LISTING_REPORTS)
def test_listing_report_matches_sql_row_order(results, data_dir, name):
    assert (
        results[name].result().to_pylist()
        == run_sql(data_dir, load_query_sql(name)).to_pylist()
    )


@pytest.mark.parametrize("name", sorted(set(QUERIES) - list_defined_queries()))
def test_query_without_sql_definition_runs(results, name):
    assert results[name].result().num_columns > 0

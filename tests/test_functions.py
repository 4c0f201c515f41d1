"""Tests for timestamp, numeric and geospatial column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from curbside.functions import times
from curbside.functions.geo import great_circle_km, grid_cell_index, is_valid_position
from curbside.functions.numbers import finite_or_null, total
from curbside.schemas import DOUBLE, LONG, STRING, columns
from tests.builders import make_df
from tests.comparing import collect_sorted_rows


def evaluate(spark, *expressions) -> tuple:
    aliased_columns = [
        expression.alias(f"value_{i}") for i, expression in enumerate(expressions)
    ]
    return collect_sorted_rows(spark.range(1).select(*aliased_columns))[0]


def test_pre_epoch_timestamps_are_floored(spark):
    timestamp = times.timestamp_literal(
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC)
    )
    assert evaluate(
        spark,
        times.floor_time(timestamp, times.HOUR),
        times.period_index(timestamp, times.MINUTE),
        times.utc_date(timestamp),
    ) == (datetime(1969, 12, 31, 23, tzinfo=UTC), -1, date(1969, 12, 31))


def test_utc_formatting_is_unaffected_by_session_time_zone_dst_gap(spark):
    timestamp = times.timestamp_literal(
        datetime(2024, 3, 10, 2, 30, 0, 500, tzinfo=UTC)
    )
    assert evaluate(spark, times.format_utc_timestamp(timestamp)) == (
        "2024-03-10 02:30:00.000500 UTC",
    )


@pytest.mark.parametrize(
    ("moment", "expected"),
    [
        (datetime(2024, 3, 9, 4, 59, tzinfo=UTC), (5, 23, 23)),
        (datetime(2024, 3, 9, 5, tzinfo=UTC), (6, 0, 24)),
        (datetime(2024, 7, 1, 4, 30, tzinfo=UTC), (7, 23, 47)),
    ],
)
def test_local_time_uses_fixed_utc_minus_five_offset(spark, moment, expected):
    functions = (times.local_weekday, times.local_hour, times.demand_slot)
    assert (
        evaluate(
            spark,
            *(function(times.timestamp_literal(moment)) for function in functions),
        )
        == expected
    )


def test_timestamp_literal_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.timestamp_literal(datetime.fromisoformat("2024-03-09"))


def test_total_is_exact_and_returns_null_on_overflow(spark):
    max_long = 2**63 - 1
    groups = {
        "cancels": [max_long, max_long, -max_long],
        "nulls": [None],
        "overflows": [max_long, 1],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    totals_df = (
        make_df(spark, rows, columns(name=STRING, value=LONG))
        .groupBy("name")
        .agg(total("value"))
    )
    assert collect_sorted_rows(totals_df) == [
        ("cancels", max_long),
        ("nulls", 0),
        ("overflows", None),
    ]


def test_non_finite_values_become_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf]
    assert evaluate(spark, *(finite_or_null(lit(value)) for value in values)) == (
        1.5,
        None,
        None,
        None,
    )


def test_is_valid_position_rejects_invalid_coordinates(spark):
    valid_rows = [(-90.0, 180.0), (0.0, 1.0)]
    invalid_rows = [
        (0.0, -0.0),
        (90.1, 1.0),
        (1.0, -180.1),
        (math.nan, 1.0),
        (1.0, None),
    ]
    positions_df = make_df(
        spark, valid_rows + invalid_rows, columns(north=DOUBLE, east=DOUBLE)
    )
    assert (
        collect_sorted_rows(
            positions_df.filter(is_valid_position(col("north"), col("east")))
        )
        == valid_rows
    )


def test_grid_cell_index_and_great_circle_distance(spark):
    cell_index, one_degree_km, antipodal_km = evaluate(
        spark,
        grid_cell_index(lit(-73.981), 100),
        great_circle_km(*map(lit, (0.0, 179.5, 0.0, -179.5))),
        great_circle_km(*map(lit, (40.7, -74.0, -40.7, 106.0))),
    )
    assert cell_index == -7399
    assert one_degree_km == pytest.approx(6371 * math.pi / 180)
    assert antipodal_km == pytest.approx(6371 * math.pi)

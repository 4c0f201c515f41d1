"""Tests for queries with no exact SQL equivalent, checked by brute force or against error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from curbside.definitions import resolve_includes
from curbside.plans import feed, rides
from curbside.plans.rides.capture import HOURLY_SKETCHES, estimate_rides
from curbside.plans.rides.places import label_connected_areas
from curbside.schemas import INT, PAYLOAD, columns
from curbside.sources.tables import Table
from curbside.streaming import (
    approx_lag_percentiles,
    land_filtered_records,
    late_delivery_report,
)
from tests.awkward_data import write_edge_case_tables
from tests.builders import add_parquet_file, make_df
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql


@pytest.fixture(scope="module", params=["recorded", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "recorded":
        return data_root / "sf0.1"
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


def query_messages(data_dir, query):
    include = "-- include: screened_messages from ride_messages"
    return run_sql(data_dir, resolve_includes(f"{include}\n{query}"))


def test_ingests_every_stop(spark, data_dir):
    query = "SELECT ride_id, timestamp, ride_status, passenger_count FROM stops"
    expected = query_messages(data_dir, query)
    assert_same_rows(land_filtered_records(spark, data_dir).drop("processed"), expected)


def test_late_deliveries_match_sequential_scan(spark, data_dir):
    max_hour, is_late = -math.inf, {}
    for delivery in pq.read_table(data_dir / "ride_messages.parquet").to_pylist():
        hour = delivery["publish_time"].timestamp() // 3600
        is_late.setdefault(delivery["message_id"], hour < max_hour)
        max_hour = max(max_hour, hour)
    expected = sorted((message_id,) for message_id, late in is_late.items() if late)
    assert expected
    assert (
        collect_sorted_rows(late_delivery_report(spark, data_dir), "message_id")
        == expected
    )


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    query = """
        SELECT time_bucket(INTERVAL 1 HOUR, publish_time), list(lag ORDER BY lag)
        FROM (SELECT *, (epoch_us(publish_time) - epoch_us(timestamp)) / 1e6 AS lag FROM valid)
        WHERE lag IS NOT NULL GROUP BY ALL"""
    lags_by_hour = dict(collect_sorted_rows(query_messages(data_dir, query)))
    hourly_rows = collect_sorted_rows(approx_lag_percentiles(spark, data_dir))
    assert [row[:2] for row in hourly_rows] == [
        (hour, len(lags)) for hour, lags in lags_by_hour.items()
    ]
    for hour, count, *estimates in hourly_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert (
                lags_by_hour[hour][min_rank - 1]
                <= estimate
                <= lags_by_hour[hour][max_rank - 1]
            )


def test_history_precheck_has_no_false_negatives(spark, data_dir):
    query = "SELECT DISTINCT ride_id, ride_status FROM stops WHERE ride_id IS NOT NULL"
    incoming_keys = query_messages(data_dir, query)
    existing_keys = set(
        collect_sorted_rows(
            run_sql(data_dir, "SELECT ride_id, ride_status FROM filtered_records")
        )
    )
    precheck_rows = collect_sorted_rows(feed.history_precheck(spark, data_dir))
    assert [row[:2] for row in precheck_rows] == collect_sorted_rows(incoming_keys)
    confusion_matrix = Counter(
        (row[:2] in existing_keys, row[2]) for row in precheck_rows
    )
    assert confusion_matrix[True, True] > 0
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.005 * confusion_matrix[False, False] + 1


def test_approx_distinct_rides_are_within_five_percent(spark, data_dir, tmp_path):
    query = """
        SELECT grain, if(grain = 'all', NULL, date_trunc(grain, timestamp)), count(*),
            count(DISTINCT ride_id)
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM ride_points)
        WHERE ride_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL"""
    estimates = collect_sorted_rows(
        rides.approx_distinct_rides(spark, data_dir, target=str(tmp_path))
    )
    for estimate, exact in zip(
        estimates, collect_sorted_rows(run_sql(data_dir, query)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)
    assert (
        collect_sorted_rows(
            estimate_rides(Table(spark, tmp_path, HOURLY_SKETCHES).read())
        )
        == estimates
    )


@pytest.mark.parametrize("share", [0.01, 0.08])
def test_approx_noisy_rides_finds_all_heavy_hitters_and_no_low_volume_rides(
    spark, data_dir, share
):
    query = """
        SELECT timestamp::DATE AS day, ride_id, count(*),
            (sum(count(*)) OVER (PARTITION BY day))::BIGINT
        FROM ride_points WHERE ride_id IS NOT NULL AND timestamp IS NOT NULL
        GROUP BY day, ride_id"""
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(rides.approx_noisy_rides(spark, data_dir, share))
    }
    assert heavy_hitters
    for day, ride_id, message_count, daily_total in collect_sorted_rows(
        run_sql(data_dir, query)
    ):
        if (day, ride_id) in heavy_hitters:
            error_bound = share / 2 * daily_total
            assert message_count >= error_bound
            assert heavy_hitters.pop((day, ride_id)) == (
                pytest.approx(message_count, abs=error_bound),
                daily_total,
            )
        else:
            assert message_count < share * daily_total
    assert not heavy_hitters


def test_sample_contains_complete_rides_and_is_deterministic(spark, data_dir, tmp_path):
    query = """
        SELECT ride_id, count(*), min(timestamp), max(timestamp)
        FROM ride_points WHERE ride_id IS NOT NULL GROUP BY ALL"""
    all_rides = collect_sorted_rows(run_sql(data_dir, query))
    sample = collect_sorted_rows(
        rides.sample_test_rides(spark, data_dir, target=str(tmp_path / "sample"))
    )
    assert set(sample) <= set(all_rides)
    assert abs(len(sample) - 0.05 * len(all_rides)) <= 4 * math.sqrt(
        0.0475 * len(all_rides)
    )

    sampled_ids = {row[0] for row in sample}
    points = run_sql(data_dir, "SELECT * FROM ride_points")
    expected = points.filter(
        [ride_id in sampled_ids for ride_id in points["ride_id"].to_pylist()]
    )
    assert_same_rows(Table(spark, tmp_path / "sample", PAYLOAD).read(), expected)

    other_points = [{"ride_id": row[0]} for row in reversed(all_rides)]
    add_parquet_file(tmp_path / "ride_points.parquet", other_points, PAYLOAD)
    assert {
        row[0] for row in collect_sorted_rows(rides.sample_test_rides(spark, tmp_path))
    } == sampled_ids


def test_pickup_clusters_match_numpy_kmeans(spark, data_dir):
    query = """
        SELECT DISTINCT ride_id, latitude, longitude FROM ride_points
        WHERE ride_status = 'pickup' AND abs(latitude) <= 90 AND abs(longitude) <= 180
            AND (latitude <> 0 OR longitude <> 0)"""
    points = np.array(
        collect_sorted_rows(run_sql(data_dir, query), "latitude", "longitude")
    )
    points_by_cell = defaultdict(list)
    for point in points:
        points_by_cell[tuple(np.floor(point * 100))].append(point)
    densest_cells = sorted(
        points_by_cell, key=lambda cell: (-len(points_by_cell[cell]), cell)
    )[:8]
    centroids = np.array(
        [np.mean(points_by_cell[cell], axis=0) for cell in densest_cells]
    )
    for _ in range(10):
        labels = (
            (((points[:, None] - centroids) * [111.2, 84.3]) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    cluster_sizes = np.bincount(labels, minlength=len(centroids))
    expected = [
        (i + 1, *centroid, cluster_sizes[i]) for i, centroid in enumerate(centroids)
    ]
    actual = collect_sorted_rows(rides.pickup_clusters(spark, data_dir))
    np.testing.assert_allclose(actual, expected, rtol=1e-12)


def test_connected_area_labelling_handles_long_cell_chains(spark):
    zigzag_cells = [(cell_lat, abs(cell_lat % 8 - 4)) for cell_lat in range(-300, 300)]
    disconnected_cells = [(0, 6), (0, 7), (2, 7)]
    labelled_df = label_connected_areas(
        make_df(
            spark,
            zigzag_cells + disconnected_cells,
            columns(cell_lat=INT, cell_lon=INT),
        )
    )
    area_sizes = Counter(collect_sorted_rows(labelled_df, "area_lat", "area_lon"))
    assert area_sizes == {zigzag_cells[0]: 600, (0, 6): 2, (2, 7): 1}

"""Evaluate the models on held-out data. Rides built in the tests, including anomalies, are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from curbside.definitions import resolve_includes
from curbside.plans import models
from curbside.schemas import FILTERED_RECORDS, PAYLOAD
from tests.awkward_data import write_edge_case_tables
from tests.builders import add_parquet_file, at
from tests.comparing import collect_sorted_rows, run_sql

TRAIN_BEFORE = datetime(2024, 2, 17, tzinfo=UTC)
FORECAST_START = datetime(2024, 3, 7, tzinfo=UTC)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return data_root / request.param


def split_trips(data_dir, target_column, condition):
    """Split trips at TRAIN_BEFORE into training targets and held-out (ride_id, target) pairs."""
    query = f"""-- include: complete_trips from ride_points
        SELECT ride_id, {target_column}, pickup_time FROM located_trips
        WHERE {condition} AND pickup_time IS NOT NULL"""
    trips = collect_sorted_rows(run_sql(data_dir, resolve_includes(query)))
    train_targets = [value for _, value, time in trips if time < TRAIN_BEFORE]
    holdout = [
        (ride_id, value) for ride_id, value, time in trips if time >= TRAIN_BEFORE
    ]
    return np.array(train_targets), holdout


def make_ride(
    ride_id, start, minutes, km_per_minute=0.3, fare_per_minute=0.9, passengers=2
):
    """Build a ride heading due north, with one point per minute."""
    return [
        {
            "ride_id": ride_id,
            "point_idx": minute,
            "latitude": 40.7 + minute * km_per_minute / 111.2,
            "longitude": -74.0,
            "timestamp": start + timedelta(minutes=minute),
            "meter_reading": minute * fare_per_minute,
            "meter_increment": fare_per_minute,
            "ride_status": {0: "pickup", minutes: "dropoff"}.get(minute, "enroute"),
            "passenger_count": passengers,
        }
        for minute in range(minutes + 1)
    ]


def test_fare_predictions_outperform_median_baseline(spark, data_dir):
    train_targets, holdout = split_trips(data_dir, "fare", "fare > 0")
    predictions = collect_sorted_rows(models.predict_fare(spark, data_dir))
    assert [row[:2] for row in predictions] == holdout
    fares, predicted = np.array([row[1:] for row in predictions]).T
    assert np.median(abs(predicted - fares)) <= 0.25 * np.median(
        abs(np.median(train_targets) - fares)
    )


def test_duration_intervals_are_narrow_with_80_percent_coverage(spark, data_dir):
    train_targets, holdout = split_trips(
        data_dir, "seconds", "seconds > 0 AND seconds <= 21600"
    )
    intervals = collect_sorted_rows(models.predict_duration_range(spark, data_dir))
    assert [row[:2] for row in intervals] == holdout
    seconds, low, high = np.array([row[1:] for row in intervals]).T
    assert 0.7 <= np.mean((low <= seconds) & (seconds <= high)) <= 0.9
    assert np.median(high - low) <= np.ptp(np.percentile(train_targets, [10, 90])) / 3


def test_fare_prediction_has_no_target_leakage(spark, tmp_path):
    train_points = [
        point
        for minutes in range(2, 30)
        for point in make_ride(f"r{minutes}", at(hours=-minutes), minutes)
    ]
    predictions = []
    for fare_per_minute in (0.9, 50.0):
        input_dir = tmp_path / str(fare_per_minute)
        holdout_points = make_ride("later", at(), 10, fare_per_minute=fare_per_minute)
        add_parquet_file(
            input_dir / "ride_points.parquet", train_points + holdout_points, PAYLOAD
        )
        predictions += collect_sorted_rows(
            models.predict_fare(spark, input_dir, train_before=at()), "predicted"
        )
    assert predictions[0] == predictions[1] == (pytest.approx(9.0, rel=0.1),)


@pytest.mark.parametrize("train_before", [at(hours=-1), at(hours=15)])
def test_duration_intervals_are_finite_with_outliers_or_no_training_data(
    spark, tmp_path, train_before
):
    intervals_df = models.predict_duration_range(
        spark, write_edge_case_tables(tmp_path), train_before
    )
    bounds = collect_sorted_rows(intervals_df, "low", "high")
    assert bounds
    assert all(0 < low <= high < math.inf for low, high in bounds)


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    query = """
        SELECT time_bucket(INTERVAL 1 HOUR, timestamp), count(*) FROM filtered_records
        WHERE ride_status = 'pickup' GROUP BY ALL"""
    pickups_by_hour = dict(collect_sorted_rows(run_sql(data_dir, query)))
    hours = [FORECAST_START + timedelta(hours=offset) for offset in range(-288, 48)]
    series = [pickups_by_hour.get(hour, 0) for hour in hours]
    starts, actual, forecast = zip(
        *collect_sorted_rows(models.forecast_hourly_pickups(spark, data_dir))
    )
    assert (list(starts), list(actual)) == (hours[288:], series[288:])
    baseline_error = np.linalg.norm(np.mean(series[:288]) - np.array(actual))
    assert np.linalg.norm(np.subtract(forecast, actual)) <= 0.8 * baseline_error


def test_forecast_ignores_outlier_dates_spikes_and_future_rows(spark, tmp_path):
    counts_by_day = {-26: 1, -5: 40, -4: 40, -3: 200, -2: 40, -1: 40, 0: 70}
    pickups = [
        {"ride_status": "pickup", "timestamp": at(hours=24 * day + 12)}
        for day, count in counts_by_day.items()
        for _ in range(count)
    ]
    add_parquet_file(tmp_path / "filtered_records.parquet", pickups, FILTERED_RECORDS)
    forecast_rows = collect_sorted_rows(
        models.forecast_hourly_pickups(spark, tmp_path, start=at(), hours=24)
    )
    assert forecast_rows.pop(12) == (at(hours=12), 70, 40)
    assert [row[1:] for row in forecast_rows] == [(0, 0)] * 23


def test_anomalous_rides_score_highest_in_matching_category(spark, tmp_path):
    rng = random.Random(4)

    def make_normal_ride(ride_id, minutes):
        speed = rng.uniform(0.2, 0.4)
        rate = rng.uniform(0.7, 1.1)
        passengers = rng.choice([1, 1, 2, 5])
        return make_ride(
            ride_id, at(hours=rng.uniform(0, 24)), minutes, speed, rate, passengers
        )

    points = []
    for index in range(300):
        points += make_normal_ride(f"r{index}", rng.randrange(3, 40))
    anomalies = {
        "route": {"longitude": -73.0},
        "timing": {"timestamp": at(hours=-500)},
        "meter": {"meter_reading": 900.0},
        "passengers": {"passenger_count": 255},
    }
    for category, overrides in anomalies.items():
        anomalous_ride = make_normal_ride(category, 12)
        anomalous_ride[5] |= overrides
        points += anomalous_ride
    add_parquet_file(
        tmp_path / "ride_points.parquet", [*points, {"ride_id": "all null"}], PAYLOAD
    )

    scores = (
        models.unusual_ride_scores(spark, tmp_path)
        .orderBy("score", ascending=False)
        .collect()
    )
    assert len(scores) == 305
    assert all(math.isfinite(row.score) for row in scores)
    assert {row.ride_id for row in scores[:4]} == set(anomalies)
    for row in scores[:4]:
        assert row[f"{row.ride_id}_score"] == max(
            row[f"{category}_score"] for category in anomalies
        )

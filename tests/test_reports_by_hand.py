"""Test reports on small synthetic datasets against hand-computed results."""

from curbside.plans.audits import stored_counts_rollup, weekly_demand_profile
from curbside.plans.feed import (
    dedup_leakage,
    delivery_delays,
    delivery_disorder,
    duplicate_sources,
    duplicates_dropped,
    redelivery_causes,
    unacknowledged_by_minute,
)
from curbside.plans.models import forecast_hourly_pickups
from curbside.sources.datasets import DATASET_SCHEMAS
from curbside.streaming import late_delivery_report
from tests.builders import add_parquet_file, at, make_message, make_payload
from tests.comparing import collect_sorted_rows

DUPLICATE_PICKUPS = [
    make_message("first", at(), make_payload()),
    make_message("first", at(), make_payload()),
    make_message("same minute", at(seconds=59), make_payload()),
    make_message("same hour", at(seconds=60), make_payload(passenger_count=5)),
    make_message("same day", at(hours=1), make_payload(passenger_count=5)),
    make_message("next day", at(hours=24), make_payload()),
    make_message("other ride", at(), ride_id="b"),
    make_message("no id", at(), ride_id=None),
    make_message("no id either", at(), ride_id=None),
]

DELIVERY_LOG = [
    ("prompt", at(), None, b"a", 5, at(seconds=1), at(seconds=2)),
    ("prompt", at(), None, b"other", 4, at(seconds=901), None),
    ("retried", at(seconds=30), None, None, 3, at(seconds=40), None),
    ("retried", at(seconds=30), None, None, 2, at(seconds=100), at(seconds=120)),
    ("held", at(seconds=10), None, b"c", 1, at(seconds=500), None),
]


def write_dataset(data_dir, name: str, rows: list[tuple]) -> None:
    """Write a Parquet dataset, mapping each tuple to the leading columns of its schema."""
    schema = DATASET_SCHEMAS[name]
    add_parquet_file(
        data_dir / f"{name}.parquet",
        [dict(zip(schema.names, row)) for row in rows],
        schema,
    )


def test_duplicates_are_classified_by_cause(spark, tmp_path):
    add_parquet_file(tmp_path / "ride_messages.parquet", DUPLICATE_PICKUPS)
    deliveries_by_kind = dict(
        collect_sorted_rows(duplicate_sources(spark, tmp_path), "kind", "deliveries")
    )
    assert deliveries_by_kind == {
        "first": 2,
        "redelivered": 1,
        "republished": 3,
        "conflicting": 1,
    }


def test_longer_windows_leak_fewer_duplicates(spark, tmp_path):
    add_parquet_file(tmp_path / "ride_messages.parquet", DUPLICATE_PICKUPS)
    assert collect_sorted_rows(dedup_leakage(spark, tmp_path)) == [
        (60, "pickup", 8, 5, 2, 3),
        (3600, "pickup", 8, 5, 3, 2),
        (86400, "pickup", 8, 5, 4, 1),
    ]


def test_ride_ids_with_different_formatting_are_not_duplicates(spark, tmp_path):
    raw_ids = ["1.50", "1.5", "-0", "0", '"NaN"', r'"\"NaN\""']
    pickups = [
        make_message(raw_id, at(), make_payload().replace(b'"ride-1"', raw_id.encode()))
        for raw_id in raw_ids
    ]
    add_parquet_file(tmp_path / "ride_messages.parquet", pickups)
    assert collect_sorted_rows(duplicates_dropped(spark, tmp_path), "duplicates") == [
        (0,)
    ]


def test_rollup_sums_all_rows_without_int64_overflow(spark, tmp_path):
    status_counts = [("pickup", 2, at())] * 2 + [
        ("pickup", 4, at(1)),
        ("dropoff", 1, at(1.5)),
    ]
    passenger_counts = [(2**63 - 1, at()), (5, at(0.5)), (-6, at(1))]
    write_dataset(tmp_path, "status_counts", status_counts)
    write_dataset(tmp_path, "passenger_counts", passenger_counts)
    assert collect_sorted_rows(stored_counts_rollup(spark, tmp_path)) == [
        ("day", at(), 8, 1, 2**63 - 2, 2.0**60),
        ("hour", at(), 4, None, None, None),
        ("hour", at(1), 4, 1, -6, -1.5),
    ]


def test_demand_is_profiled_by_local_weekday_and_hour(spark, tmp_path):
    # The base timestamp, midnight UTC, is 19:00 on a Friday in local time.
    pickups = [
        ("a", 0),
        ("a", 0.5),
        (None, 0),
        (None, 0),
        ("b", 0),
        ("a", 7 * 24),
        ("c", 5),
    ]
    write_dataset(
        tmp_path,
        "filtered_records",
        [(ride_id, at(hours), "pickup") for ride_id, hours in pickups],
    )
    profile = collect_sorted_rows(weekly_demand_profile(spark, tmp_path))
    assert profile == [(5, 19, 2, 4, 3, 2.0), (6, 0, 1, 1, 1, 1.0)]


def test_forecast_training_has_no_lookback_limit(spark, tmp_path):
    year_before = at(-24 * 7 * 52)
    write_dataset(tmp_path, "filtered_records", [("a", year_before, "pickup")] * 9)
    forecast_df = forecast_hourly_pickups(spark, tmp_path, start=at(), hours=1)
    assert collect_sorted_rows(forecast_df) == [(at(), 0, 9.0)]


def test_reports_backlog_delays_and_redeliveries_from_delivery_log(spark, tmp_path):
    write_dataset(tmp_path, "ride_deliveries", DELIVERY_LOG)
    assert collect_sorted_rows(
        unacknowledged_by_minute(spark, tmp_path, retention_seconds=150)
    ) == [
        (at(), 1, 0, 0.0),
        (at(minutes=1), 2, 1, 50.0),
        (at(minutes=2), 1, 1, 110.0),
    ]
    assert collect_sorted_rows(delivery_delays(spark, tmp_path)) == [
        (at(), "delivery", 3, 10.0, 490.0, 490.0),
        (at(), "handling", 2, 1.0, 80.0, 80.0),
    ]
    causes = collect_sorted_rows(redelivery_causes(spark, tmp_path))
    assert causes == [(False, False, 1, 60.0), (True, True, 1, 900.0)]


def test_delivery_log_order_overrides_row_order(spark, tmp_path):
    write_dataset(
        tmp_path, "ride_deliveries", sorted(DELIVERY_LOG, key=lambda row: row[1])
    )
    out_of_order_df = delivery_disorder(spark, tmp_path, [19, 20], "ride_deliveries")
    assert collect_sorted_rows(out_of_order_df, "lateness_seconds", "at_risk") == [
        (19, 1),
        (20, 0),
    ]
    late_df = late_delivery_report(spark, tmp_path, 20, "ride_deliveries")
    assert collect_sorted_rows(
        late_df, "message_id", "seconds_late", "fired_count"
    ) == [("held", 10.0, 1)]

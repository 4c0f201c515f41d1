"""Test physical plan properties that only matter at scale and are not visible in query results."""

import re

import pytest

from curbside.catalog import QUERIES
from curbside.operators.history import indexed_history
from curbside.sessions import use_default_settings
from curbside.sources.datasets import get_ordered_subscription, read_dataset
from curbside.sources.subscriptions import FileSubscription
from tests.builders import at


@pytest.fixture
def executed_plan(spark, data_root):
    def get_executed_plan(name: str) -> str:
        result_df = QUERIES[name](spark, data_root / "sf0.001")
        result_df.collect()
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        return plan.partition("\n+- == Initial Plan ==")[0]

    conf_key = "spark.sql.maxMetadataStringLength"
    spark.conf.set(conf_key, "1000")
    yield get_executed_plan
    spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "name", ["parse_messages", "duplicates_dropped", "window_clock_drift"]
)
def test_payloads_are_read_and_parsed_once(executed_plan, name):
    plan = executed_plan(name)
    assert plan.count("FileScan") == 1
    assert plan.count("from_json(ArrayType(MapType") == 1
    assert "attributes" not in plan


@pytest.mark.parametrize(
    "name", ["pickup_vs_dropoff_passengers", "hourly_volume_anomalies"]
)
def test_two_pass_hourly_queries_use_one_scan(executed_plan, name):
    assert executed_plan(name).count("FileScan") == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("passenger_total_between", "GreaterThan(timestamp"),
        ("duplicate_check", "EqualTo(ride_status,dropoff)"),
        ("active_rides", "In(ride_status"),
    ],
)
def test_filters_are_pushed_down(executed_plan, name, pushed):
    assert pushed in executed_plan(name).partition("PushedFilters")[2]


def test_top_cells_are_selected_before_shuffle(executed_plan):
    assert re.search("WindowGroupLimit.*Partial", executed_plan("pickup_hotspots"))


@pytest.mark.parametrize("name", ["meter_audit", "ride_distances"])
def test_shuffles_points_once_then_only_block_summaries(executed_plan, name):
    plan = re.sub(r"#\d+L?", "", executed_plan(name))
    exchanges = re.findall(r"Exchange (\w+)\((.*), \d+\)", plan)
    assert exchanges == [
        ("hashpartitioning", "ride_id"),
        ("hashpartitioning", "ride_id, _block"),
    ]


def test_deliveries_do_not_shuffle_file_paths(spark, data_root):
    deliveries_df = get_ordered_subscription(
        spark, data_root / "sf0.001", "ride_messages"
    ).read(spark)
    assert "string" not in dict(deliveries_df.dtypes)["arrival"]


def test_lookup_does_not_shuffle_history(spark, data_root):
    records_df = read_dataset(spark, data_root / "sf0.001", "filtered_records")
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with use_default_settings(spark, no_broadcast_conf), indexed_history(
        records_df
    ) as history:
        plan = (
            history.known_pairs(records_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    plan_above_scan, scan, _ = plan.partition("ride_history")
    assert (
        scan
        and "SortMergeJoin" in plan_above_scan
        and "Exchange" not in plan_above_scan
    )


def test_purge_filter_is_pushed_down(spark, data_root):
    subscription = FileSubscription(
        str(data_root / "sf0.001" / "ride_messages.parquet")
    )
    plan = (
        subscription.read(spark, since=at())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "GreaterThanOrEqual(publish_time" in plan.partition("PushedFilters")[2]

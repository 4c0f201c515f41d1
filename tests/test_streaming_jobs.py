"""Tests for streaming jobs other than the ride job, across batches and restarts. All messages are synthetic."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from curbside.catalog import STREAM_JOBS
from curbside.definitions import load_query_sql
from curbside.operators.parsing import payload_bytes
from curbside.operators.windows import Windows
from curbside.schemas import FILTERED_RECORDS
from curbside.sources.datasets import get_dataset_table
from curbside.sources.subscriptions import FileSubscription, DeliveryOrder
from curbside.sources.tables import Table
from curbside.streaming.late_deliveries import late_messages
from curbside.streaming.ride_states import RIDE_STATES, update_states
from curbside.streaming.runner import StreamRun, StopCondition
from tests.awkward_data import generate_edge_case_messages
from tests.builders import add_parquet_file, at, make_df, make_message
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql

# Maps each job to the reference SQL query that defines its expected output.
REFERENCE_QUERIES = {
    "capture": "capture_all_fields",
    "field-totals": "hourly_meter_totals",
    "history-check": "dedup_against_history",
    "lookback": "dedup_lookback",
    "on-time-counts": "event_time_counts",
    "quarantine": "quarantine_bad_messages",
    "reject-rates": "reject_rate_by_hour",
    "relay": "drop_redeliveries",
    "revised-counts": "stream_revised_counts",
    "ride-matching": "stream_completed_rides",
    "ride-states": "stream_ride_state",
    "ride-totals": "stream_sliding_counts",
    "sessions": "stream_ride_sessions",
}


class JobHarness:
    """Test harness that restarts a streaming job for each delivery of messages."""

    def __init__(
        self,
        spark,
        folder,
        name,
        lateness_seconds=3600,
        order=DeliveryOrder.BATCHES,
        **options,
    ):
        self.job, schema = STREAM_JOBS[name]
        self.spark = spark
        self.folder = folder
        self.options = options
        self.lateness_seconds = lateness_seconds
        self.order = order
        self.inbox = folder / "ride_messages.parquet"
        self.target = Table(spark, folder / "target", schema).create()

    def deliver(self, messages, until=StopCondition.CAUGHT_UP) -> StreamRun:
        add_parquet_file(self.inbox, messages)
        subscription = FileSubscription(str(self.inbox), order=self.order)
        checkpoint_dir = str(self.folder / "job")
        run = StreamRun(
            self.spark, subscription, checkpoint_dir, until, self.lateness_seconds
        )
        self.job(run, self.target, **self.options)
        return run

    def stored(self, *column_names):
        return collect_sorted_rows(self.target.read(), *column_names)


@pytest.fixture(scope="module")
def restarted_jobs(spark, tmp_path_factory):
    """Run each job three times on messages that arrive up to two hours out of order."""
    rng = random.Random(21)
    messages = generate_edge_case_messages(rng)
    messages.sort(
        key=lambda row: row["publish_time"] + timedelta(hours=2 * rng.random())
    )
    job_dirs = {name: tmp_path_factory.mktemp(name) for name in REFERENCE_QUERIES}
    history_rows = [
        {"ride_id": ride_id, "ride_status": "pickup"}
        for ride_id in ("flood", "flood", "", None)
    ]
    add_parquet_file(
        job_dirs["history-check"] / "filtered_records.parquet",
        history_rows,
        FILTERED_RECORDS,
    )
    options = {
        "history-check": {
            "history": get_dataset_table(
                spark, job_dirs["history-check"], "filtered_records"
            )
        },
        "ride-matching": {"confirm_seconds": 2 * 3600},
        "ride-totals": {"windows": Windows(3600, slide_seconds=300)},
    }

    def run_with_restarts(name):
        harness = JobHarness(
            spark, job_dirs[name], name, 2 * 3600, **options.get(name, {})
        )
        harness.deliver(messages[:300])
        harness.deliver(messages[300:500])
        intermediate_row_count = harness.target.read().count()
        harness.deliver(messages[500:], StopCondition.END)
        return harness, intermediate_row_count

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_with_restarts, name) for name in REFERENCE_QUERIES
        }


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_restarts_and_out_of_order_messages_do_not_change_output(restarted_jobs, name):
    harness, intermediate_row_count = restarted_jobs[name].result()
    assert intermediate_row_count > 0
    expected = run_sql(harness.folder, load_query_sql(REFERENCE_QUERIES[name]))
    actual_df = harness.target.read()
    if "data" in actual_df.columns:
        actual_df = actual_df.withColumn("data_bytes", payload_bytes())
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_relay_deduplicates_by_id_and_accepts_arbitrarily_late_messages(
    spark, tmp_path
):
    harness = JobHarness(spark, tmp_path, "relay")
    harness.deliver([make_message("m1", at()), make_message("m2", at(hours=9000))])
    harness.deliver([make_message("m3", at(hours=9001))])
    harness.deliver([make_message("m1", at()), make_message("m4", at())])
    assert harness.stored("message_id") == [("m1",), ("m2",), ("m3",), ("m4",)]


@pytest.mark.parametrize("name", ["quarantine", "relay"])
def test_dedup_state_survives_batch_failure_after_write(
    spark, tmp_path, monkeypatch, name
):
    harness = JobHarness(spark, tmp_path, name)
    original_append = Table.append
    first = make_message("m1", at(), b"?")
    second = make_message("m2", at(), b"?")

    def append_and_fail(table, df, write_id):
        original_append(table, df, write_id)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Table, "append", append_and_fail)
        harness.deliver([first])
    harness.deliver([first, second])
    assert harness.stored("message_id") == [("m1",), ("m2",)]


@pytest.mark.parametrize("name", ["capture", "lookback", "reject-rates", "sessions"])
def test_message_with_pre_epoch_publish_time_is_not_dropped(spark, tmp_path, name):
    harness = JobHarness(spark, tmp_path, name)
    harness.deliver(
        [make_message("m1", at().replace(year=1969)), make_message("m2", at())] * 2,
        StopCondition.END,
    )
    expected = run_sql(tmp_path, load_query_sql(REFERENCE_QUERIES[name]))
    assert len(expected) == 2
    assert_same_rows(harness.target.read(), expected)


def test_revised_counts_keep_no_state_per_publish_time(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "revised-counts")
    run = harness.deliver(
        [make_message(f"m{second}", at(seconds=second)) for second in range(50)]
    )
    checkpoint_dir = str(run.checkpoint.query_folder())
    for operator_id in (0, 1):
        assert (
            spark.read.load(
                checkpoint_dir, "statestore", operatorId=operator_id
            ).count()
            == 1
        )


def test_provisional_counts_are_revised_in_place(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "revised-counts")
    harness.deliver([make_message("m1", at(minutes=1), ride_id="a")])
    assert harness.stored("window_start", "count", "last_published") == [
        (at(), 1, at(minutes=1))
    ]
    event_time = at(minutes=2).isoformat()
    harness.deliver(
        [
            make_message("m2", at(hours=50), ride_id=None, timestamp=event_time),
            make_message("m3", at(hours=99), ride_id="a", timestamp=event_time),
        ]
    )
    assert harness.stored("window_start", "count", "last_published") == [
        (at(), 2, at(hours=99))
    ]


def test_dropped_duplicate_still_extends_lookback_window(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, "lookback", lookback_seconds=60)
    publish_times = [
        at(seconds=10),
        at(seconds=70),
        at(seconds=130),
        at(seconds=190, micros=1),
    ]
    messages = [
        make_message(f"m{index}", publish_time)
        for index, publish_time in enumerate(publish_times)
    ]
    harness.deliver(messages[1::2])
    harness.deliver(messages[::2], StopCondition.END)
    assert harness.stored("message_id") == [("m0",), ("m3",)]


def test_pickups_are_finalized_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    harness = JobHarness(spark, tmp_path, "ride-matching", lateness_seconds=0)
    harness.deliver(
        [make_message(ride_id, at(), ride_id=ride_id) for ride_id in ("a", "b")]
    )
    assert harness.stored() == []

    original_replace = Table.replace

    def replace_and_fail(*args):
        original_replace(*args)
        raise OSError("made-up failure")

    second_batch = [
        make_message("c", at(hours=5), ride_id="c"),
        make_message("a-end", at(hours=6), ride_id="a", ride_status="dropoff"),
    ]
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Table, "replace", replace_and_fail)
        harness.deliver(second_batch)
    assert harness.stored("pickup_id", "dropoff_id") == [("a", "a-end"), ("b", None)]

    for _ in range(2):
        harness.deliver([], StopCondition.END)
        matches = harness.stored("pickup_id", "dropoff_id")
        assert matches == [("a", "a-end"), ("b", None), ("c", None)]


def test_match_is_written_immediately_and_clock_ticks_expire_unmatched_pickup(
    spark, tmp_path
):
    harness = JobHarness(spark, tmp_path, "ride-matching")
    dropoff = make_message("a-end", at(seconds=1), ride_id="a", ride_status="dropoff")
    run = harness.deliver(
        [
            dropoff,
            *(make_message(ride_id, at(), ride_id=ride_id) for ride_id in ("a", "b")),
        ]
    )
    for hours, unmatched in ((6.9, []), (7, [("b", None)]), (720, [("b", None)])):
        run.checkpoint.tick(int(at(hours).timestamp()) * 1_000_000)
        harness.job(run, harness.target)
        assert harness.stored("pickup_id", "dropoff_id") == [("a", "a-end"), *unmatched]


def test_state_table_has_one_row_per_ride_and_preserves_unaffected_partitions(
    spark, tmp_path
):
    def apply_updates(write_id, *rows):
        column_names = ("ride_id", "ride_status", "timestamp", "publish_time")
        messages_df = make_df(
            spark, [dict(zip(column_names, row)) for row in rows], RIDE_STATES
        )
        update_states(
            Table(spark, table_dir, RIDE_STATES).create(), messages_df, write_id
        )

    table_dir = tmp_path / "states"
    enroute_rows = [(ride_id, "enroute", at(47), at(47)) for ride_id in "bc"]
    apply_updates("first", ("a", "dropoff", at(), at()), *enroute_rows)
    unaffected_partition_files = list(table_dir.glob("day=2024-03-09/*.parquet"))
    for _ in range(2):
        apply_updates(
            "second", ("b", "dropoff", at(48), at(48)), ("c", "pickup", at(46), at(48))
        )
    assert collect_sorted_rows(
        spark.read.parquet(str(table_dir)), "ride_id", "ride_status", "messages"
    ) == [
        ("a", "dropoff", 1),
        ("b", "dropoff", 2),
        ("c", "enroute", 2),
    ]
    assert unaffected_partition_files and all(
        path.exists() for path in unaffected_partition_files
    )


@pytest.mark.parametrize("first_batch", [2, 6])
def test_late_deliveries_are_independent_of_batch_boundaries(
    spark, tmp_path, first_batch
):
    on_time_message = make_message("counted", at(minutes=50))
    deliveries = [
        on_time_message,
        make_message("closes", at(hours=1, seconds=7)),
        make_message("late", at(minutes=55)),
        on_time_message,
        make_message("out of order", at(hours=1, seconds=1)),
        make_message("late", at(minutes=55)),
    ]
    harness = JobHarness(spark, tmp_path, "punctual-counts", order=DeliveryOrder.ROWS)
    harness.deliver(deliveries[:first_batch])
    assert harness.stored("window_start", "count") == [(at(), 1)]
    run = harness.deliver(deliveries[first_batch:], StopCondition.END)
    assert harness.stored("window_start", "count") == [(at(), 1), (at(hours=1), 2)]
    late_df = late_messages(run, harness.target.read())
    assert collect_sorted_rows(
        late_df, "message_id", "seconds_late", "fired_count"
    ) == [("late", 7.0, 1)]

"""Tests for the ride job across batches, restarts and failures. All messages and failures are synthetic."""

import logging
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from curbside.operators.parsing import distinct_stops
from curbside.operators.windows import Windows, aggregate_ride_totals
from curbside.schemas import DELIVERY, ENVELOPE, PASSENGER_COUNTS, STATUS_COUNTS
from curbside.sources.datasets import read_dataset
from curbside.sources.subscriptions import FileSubscription
from curbside.sources.tables import Table, TableError
from curbside.sources.warehouse import Warehouse
from curbside.streaming import closing
from curbside.streaming.checkpoints import CheckpointError
from curbside.streaming.drills import (
    run_monitoring_drill,
    run_purge_drill,
    run_restart_drill,
    run_timing_drill,
)
from curbside.streaming.health import get_subscription_health
from curbside.streaming.ride_job import JobOptions, run_landing, run_ride_job
from curbside.streaming.ride_job_replays import (
    bad_message_warnings,
    replay_test_subscription,
)
from curbside.streaming.runner import StreamRun, StopCondition
from tests.builders import ABSENT, add_parquet_file, at, make_df, make_message
from tests.comparing import collect_sorted_rows

ALL_FEATURES_OPTIONS = JobOptions(deduplicate=True, raw_messages=True)

FIRST_PART = [
    make_message("m1", at(seconds=5), ride_id="a", passenger_count=3),
    make_message("m2", at(seconds=6), ride_id="b", passenger_count=1),
    make_message("m3", at(seconds=7), ride_id="a", ride_status="enroute"),
    make_message("m4", at(seconds=8), b"not a payload"),
]
SECOND_PART = [
    FIRST_PART[1],
    FIRST_PART[3],
    make_message("m5", at(seconds=1), ride_id="a", passenger_count=2),
    make_message("m6", at(minutes=30), ride_id="a", ride_status="dropoff"),
    make_message("m7", at(hours=1), ride_id="a", passenger_count=4),
    make_message("m8", at(hours=1), timestamp=ABSENT),
]
EXPECTED_AMOUNTS = [
    ("filtered_records", "dropoff", None, 1),
    ("filtered_records", "pickup", None, 4),
    ("passenger_counts", "pickup", at(), 2 + 1),
    ("passenger_counts", "pickup", at(hours=1), 4),
    ("status_counts", "dropoff", at(), 1),
    ("status_counts", "pickup", at(), 2),
    ("status_counts", "pickup", at(hours=1), 1),
]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, tmp_path, inbox):
    return StreamRun(
        spark,
        FileSubscription(str(inbox)),
        str(tmp_path / "job"),
        StopCondition.CAUGHT_UP,
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse")).create()


def with_stop_at_end(run: StreamRun) -> StreamRun:
    return replace(run, until=StopCondition.END)


def counts(warehouse: Warehouse) -> list[tuple]:
    return collect_sorted_rows(warehouse.status_counts.read(), "window_start", "count")


def get_health_metrics(run: StreamRun, *metric_names: str) -> tuple:
    return collect_sorted_rows(get_subscription_health(run), *metric_names)[0]


def with_delivery_log(messages: list[dict]) -> list[dict]:
    """Add delivery log fields that preserve the list order, with two messages per delivery time."""
    return [
        row
        | {
            "delivery_time": at(seconds=index // 2),
            "delivery_id": index % 2 - index // 2 * 2,
        }
        for index, row in enumerate(messages)
    ]


def test_uninterrupted_run_writes_all_outputs_and_logs_metrics(
    run, inbox, warehouse, caplog
):
    add_parquet_file(inbox, FIRST_PART + SECOND_PART)
    original_conf = run.spark.conf.getAll
    started_at = datetime.now(UTC).replace(microsecond=0)
    with caplog.at_level(logging.INFO, "curbside"):
        run_ride_job(with_stop_at_end(run), warehouse, ALL_FEATURES_OPTIONS)

    assert collect_sorted_rows(warehouse.stored_amounts()) == EXPECTED_AMOUNTS
    assert collect_sorted_rows(
        warehouse.rejected_messages.read(), "reason", "data"
    ) == [
        ("missing:timestamp", SECOND_PART[-1]["data"]),
        ("not_json", b"not a payload"),
    ]
    assert collect_sorted_rows(warehouse.dropped_duplicates.read(), "duplicates") == [
        (0,),
        (0,),
        (1,),
    ]
    for (processed_at,) in collect_sorted_rows(
        warehouse.filtered_records.read(), "processed"
    ):
        assert started_at <= processed_at <= datetime.now(UTC)
        assert processed_at.microsecond == 0
    assert "rejected {'missing:timestamp': 1, 'not_json': 1}" in caplog.text
    assert (
        "2024-03-09 00:00:00.000000 UTC, pickup: counted 2, dropped 1 duplicates"
        in caplog.text
    )
    assert run.spark.conf.getAll == original_conf

    arrow_table = pq.read_table(str(warehouse.status_counts.location))
    assert collect_sorted_rows(
        arrow_table, *STATUS_COUNTS.names
    ) == collect_sorted_rows(warehouse.status_counts.read())


def test_open_windows_and_dedup_state_survive_restart(run, inbox, warehouse):
    add_parquet_file(inbox, FIRST_PART)
    run_ride_job(run, warehouse, ALL_FEATURES_OPTIONS)
    assert collect_sorted_rows(warehouse.stored_amounts()) == [
        ("filtered_records", "pickup", None, 2)
    ]

    add_parquet_file(inbox, SECOND_PART)
    for _ in range(2):
        run_ride_job(with_stop_at_end(run), warehouse, ALL_FEATURES_OPTIONS)
        assert collect_sorted_rows(warehouse.stored_amounts()) == EXPECTED_AMOUNTS
    assert warehouse.rejected_messages.read().count() == 2
    with pytest.raises(CheckpointError, match="has ended"):
        run_ride_job(run, warehouse, ALL_FEATURES_OPTIONS)


@pytest.mark.parametrize("last_written", ["status_counts", "filtered_records"])
def test_retry_of_partially_written_batch_is_idempotent(
    run, inbox, warehouse, monkeypatch, last_written
):
    add_parquet_file(inbox, FIRST_PART + SECOND_PART)
    original_append = Table.append

    def append_and_fail(table, df, write_id):
        original_append(table, df, write_id)
        if table is getattr(warehouse, last_written):
            raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(Table, "append", append_and_fail)
        run_ride_job(with_stop_at_end(run), warehouse, ALL_FEATURES_OPTIONS)
    assert not run.spark.streams.active

    run_ride_job(with_stop_at_end(run), warehouse, ALL_FEATURES_OPTIONS)
    assert collect_sorted_rows(warehouse.stored_amounts()) == EXPECTED_AMOUNTS


def test_stream_is_not_marked_ended_when_query_stops_mid_batch(spark, run, inbox):
    add_parquet_file(inbox, FIRST_PART)
    batch_started = threading.Event()

    def block_until_stopped(*_):
        batch_started.set()
        spark._jvm.Thread.sleep(120_000)

    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            with_stop_at_end(run).execute, run.messages(), block_until_stopped
        )
        wait_until(job, batch_started.is_set)
        spark.streams.active[0].stop()
        with pytest.raises(CheckpointError, match="stopped midway"):
            job.result()
    assert not run.checkpoint.has_ended()


def test_restart_drill_matches_uninterrupted_run(spark):
    batch_dfs = [make_df(spark, batch, ENVELOPE) for batch in (SECOND_PART, FIRST_PART)]
    assert collect_sorted_rows(run_restart_drill(batch_dfs)) == EXPECTED_AMOUNTS


def test_warnings_include_payload_and_error_position(spark, tmp_path):
    payloads = [None, '{"é":1,\n x}'.encode(), b"\xff", b"{}"]
    invalid_messages = [
        make_message(f"m{index}", at(), data) for index, data in enumerate(payloads)
    ]
    add_parquet_file(
        tmp_path / "test_messages.parquet",
        [*invalid_messages, *invalid_messages, make_message("valid", at())],
    )
    warnings_df = bad_message_warnings(spark, tmp_path).drop("error")
    assert collect_sorted_rows(warnings_df) == [
        ("m0", None, "not_json", 0, 1, 1),
        ("m1", payloads[1].hex().upper(), "not_json", 9, 2, 2),
        ("m2", "FF", "bad_encoding", None, None, None),
        ("m3", "7B7D", "missing:ride_id", None, None, None),
    ]


def test_batch_aggregation_matches_streaming_output(spark, data_root):
    data_dir = data_root / "sf0.01"
    messages_df = read_dataset(spark, data_dir, "test_messages")
    stops_df = distinct_stops(messages_df, "ride_id", "ride_status", "passenger_count")
    streamed_df = replay_test_subscription(spark, data_dir)
    assert collect_sorted_rows(
        aggregate_ride_totals(stops_df, Windows(60)), *streamed_df.columns
    ) == collect_sorted_rows(streamed_df)


def test_restart_with_different_window_config_is_rejected(run, inbox, warehouse):
    add_parquet_file(inbox, FIRST_PART)
    run_ride_job(run, warehouse)
    with pytest.raises(CheckpointError, match="was started with"):
        run_ride_job(run, warehouse, JobOptions(Windows(60)))


def test_ride_deduplication_and_raw_landing_are_disabled_by_default(
    run, inbox, warehouse
):
    add_parquet_file(inbox, FIRST_PART)
    add_parquet_file(inbox, SECOND_PART)
    per_file_subscription = FileSubscription(str(inbox), batch_limit=1)
    run_ride_job(
        replace(with_stop_at_end(run), subscription=per_file_subscription), warehouse
    )
    totals = collect_sorted_rows(warehouse.stored_totals(), "count", "sum_passengers")
    assert totals == [(1, None), (1, 4), (3, 6)]
    assert warehouse.filtered_records.read().isEmpty()


def test_window_fires_at_its_end_and_late_messages_are_stored(run, inbox, warehouse):
    add_parquet_file(
        inbox, [make_message("m1", at(minutes=1)), make_message("m2", at(hours=9))]
    )
    run_ride_job(run, warehouse, ALL_FEATURES_OPTIONS)
    assert counts(warehouse) == [(at(), 1)]

    pre_epoch_time = at().replace(year=1969)
    late_messages = [
        make_message("hours late", at(minutes=2)),
        make_message("years late", pre_epoch_time),
    ]
    other_messages = [
        make_message("broken", at(), b"?"),
        make_message("open", at(hours=9), ride_id="b"),
    ]
    for until in (StopCondition.CAUGHT_UP, StopCondition.END):
        add_parquet_file(inbox, late_messages + other_messages)
        run_ride_job(replace(run, until=until), warehouse, ALL_FEATURES_OPTIONS)
    assert counts(warehouse) == [(at(), 1), (at(hours=9), 2)]
    late_df = warehouse.late_messages.read()
    late_rows = collect_sorted_rows(
        late_df, "message_id", "window_start", "clock_at_delivery"
    )
    assert late_rows == [
        ("hours late", at(), at(hours=9)),
        ("years late", pre_epoch_time, at(hours=9)),
    ]
    assert warehouse.filtered_records.read().count() == 5
    assert warehouse.rejected_messages.read().count() == 1


@pytest.mark.parametrize("cut", [3, 9])
def test_lateness_with_delivery_log_is_independent_of_batch_boundaries(spark, cut):
    deliveries = with_delivery_log(
        [
            make_message("on time", at(minutes=59)),
            make_message("on time", at(hours=5), passenger_count=50),
            make_message("still on time", at(minutes=1), passenger_count=3),
            make_message("closes", at(hours=1), b"not a payload"),
            make_message("late", at(minutes=30)),
            make_message("closes", at(minutes=30)),
            make_message("next hour", at(hours=1)),
            make_message("closes again", at(hours=2), ride_status="enroute"),
            make_message("left open", at(hours=2)),
        ]
    )
    batch_dfs = [
        make_df(spark, batch[::-1], DELIVERY)
        for batch in (deliveries[:cut], deliveries[cut:])
    ]
    stored_rows = collect_sorted_rows(
        run_timing_drill(batch_dfs), "window_start", "count", "sum_passengers", "late"
    )
    assert stored_rows == [(at(), 2, 5, 1), (at(hours=1), 1, 2, 0)]


def test_sliding_windows_close_in_order_and_release_segments(run, inbox, warehouse):
    for index, minutes in enumerate([5, 36, 25, 66, 200, 201]):
        add_parquet_file(inbox, [make_message(f"m{index}", at(minutes=minutes))])
    per_file_run = replace(
        run, subscription=FileSubscription(str(inbox), batch_limit=1)
    )
    options = JobOptions(Windows(3600, slide_seconds=1800), close_after_seconds=360)
    run_ride_job(per_file_run, warehouse, options)
    assert counts(warehouse) == [(at(-0.5), 1), (at(), 3), (at(0.5), 2), (at(1), 1)]
    assert collect_sorted_rows(
        warehouse.late_messages.read(), "message_id", "window_end"
    ) == [("m2", at(0.5))]
    assert len((run.checkpoint.folder / "segments").names()) == 2


def test_merged_segments_are_counted_once_across_restarts(
    run, inbox, warehouse, monkeypatch
):
    monkeypatch.setattr(closing, "SEGMENTS_PER_MERGE", 2)
    per_file_run = replace(
        run, subscription=FileSubscription(str(inbox), batch_limit=1)
    )
    for indices in (range(3), range(3, 5)):
        for index in indices:
            add_parquet_file(inbox, [make_message(f"m{index}", at(minutes=index))])
        run_ride_job(per_file_run, warehouse)
    retained_segment_ids = [
        int(name.partition("_")[0])
        for name in (run.checkpoint.folder / "segments").names()
    ]
    assert retained_segment_ids == [1, 2, 3, 4]
    run_ride_job(with_stop_at_end(run), warehouse)
    assert counts(warehouse) == [(at(), 5)]


def test_purge_between_runs_skips_only_backlog(spark):
    deliveries = with_delivery_log(
        [
            make_message("landed", at(1), ride_id="before"),
            make_message("backlog", at(2), ride_id="skipped"),
            make_message("landed", at(4), ride_id="redelivered"),
            make_message("backlog", at(3), ride_id="after"),
            make_message("straggler", at(3, micros=-1), ride_id="skipped"),
        ]
    )
    batch_dfs = (
        make_df(spark, batch, DELIVERY) for batch in (deliveries[:1], deliveries[1:])
    )
    assert collect_sorted_rows(
        run_purge_drill(*batch_dfs, before=at(3)), "ride_id"
    ) == [("after",), ("before",)]


def test_purged_messages_are_not_written_even_after_restart(run, inbox, warehouse):
    add_parquet_file(
        inbox,
        [
            make_message("m1", at(seconds=30, micros=-1)),
            make_message("m2", at(seconds=30)),
        ],
    )
    run_ride_job(
        replace(run, purge_before=at(seconds=30)), warehouse, ALL_FEATURES_OPTIONS
    )
    add_parquet_file(
        inbox,
        [
            make_message("m3", at(seconds=2), ride_id="b"),
            make_message("m4", at(seconds=3), b""),
        ],
    )
    run_ride_job(with_stop_at_end(run), warehouse, ALL_FEATURES_OPTIONS)
    assert counts(warehouse) == [(at(), 1)]
    assert collect_sorted_rows(warehouse.filtered_records.read(), "timestamp") == [
        (at(seconds=30),)
    ]
    assert warehouse.rejected_messages.read().isEmpty()


def test_jobs_sharing_a_warehouse_append_independently(run, inbox, warehouse, tmp_path):
    add_parquet_file(inbox, FIRST_PART)
    for job_name in ("one", "other"):
        run_ride_job(
            replace(with_stop_at_end(run), checkpoint_dir=str(tmp_path / job_name)),
            warehouse,
        )
    assert counts(warehouse) == [(at(), 2), (at(), 2)]


def test_output_tables_must_exist_and_match_schema(spark, run, tmp_path):
    warehouse_dir = tmp_path / "elsewhere"
    with pytest.raises(TableError, match="does not exist"):
        run_ride_job(run, Warehouse(spark, str(warehouse_dir)))
    assert not warehouse_dir.exists()

    add_parquet_file(warehouse_dir / "status_counts.parquet", [], PASSENGER_COUNTS)
    with pytest.raises(TableError, match="stored rows"):
        run_ride_job(run, Warehouse(spark, str(warehouse_dir)).create())


def test_live_job_writes_windows_on_close_and_reports_health(run, inbox, warehouse):
    with live_job(run, warehouse, ALL_FEATURES_OPTIONS) as job:
        add_parquet_file(inbox, FIRST_PART)
        wait_until(job, lambda: warehouse.filtered_records.read().count() == 2)
        assert counts(warehouse) == []
        add_parquet_file(
            inbox, [make_message("m9", at(hours=1), ride_status="enroute")]
        )
        wait_until(job, lambda: counts(warehouse) == [(at(), 2)])
        wait_until(
            job,
            lambda: get_health_metrics(run, "batches", "handled", "backlog")
            == (2, 5, 0),
        )


def test_wall_clock_closes_windows_on_idle_stream_only_after_backlog_is_drained(
    run, inbox, warehouse
):
    now = datetime.now(UTC).replace(microsecond=0)
    add_parquet_file(
        inbox, [make_message("backlog", at()), make_message("posted by hand", now)]
    )
    options = JobOptions(Windows(1))
    with live_job(run, warehouse, options, wall_clock=True) as job:
        wait_until(job, lambda: counts(warehouse) == [(at(), 1), (now, 1)])
    with pytest.raises(ValueError, match="wall clock"):
        replace(run, wall_clock=True)


def test_health_reports_backlog_of_stopped_job(run, inbox, warehouse):
    metric_names = (
        "batches",
        "handled",
        "backlog",
        "oldest_waiting",
        "oldest_age_seconds",
    )
    add_parquet_file(inbox, FIRST_PART)
    add_parquet_file(inbox, SECOND_PART)
    assert get_health_metrics(run, *metric_names) == (0, 0, 10, at(seconds=1), 3599.0)

    run_landing(
        replace(run, subscription=FileSubscription(str(inbox), batch_limit=1)),
        warehouse,
    )
    add_parquet_file(
        inbox,
        [make_message("m9", at(hours=2)), make_message("m10", at(hours=2, seconds=5))],
    )
    assert get_health_metrics(run, *metric_names) == (2, 10, 2, at(hours=2), 5.0)
    run_landing(run, warehouse)
    assert get_health_metrics(run, *metric_names) == (3, 12, 0, None, None)


def test_backlog_grows_while_table_write_is_blocked(run, inbox, warehouse, monkeypatch):
    original_append = Table.append
    write_blocked = threading.Event()
    write_released = threading.Event()

    def append_when_released(table, df, write_id):
        if table is warehouse.status_counts:
            write_blocked.set()
            write_released.wait(120)
        original_append(table, df, write_id)

    monkeypatch.setattr(Table, "append", append_when_released)
    with live_job(run, warehouse, ALL_FEATURES_OPTIONS) as job:
        add_parquet_file(inbox, SECOND_PART)
        wait_until(job, write_blocked.is_set)
        assert get_health_metrics(run, "handled", "backlog") == (0, 6)
        add_parquet_file(inbox, FIRST_PART)
        assert get_health_metrics(run, "handled", "backlog") == (0, 10)
        write_released.set()
        wait_until(
            job, lambda: get_health_metrics(run, "handled", "backlog") == (10, 0)
        )


def test_monitoring_drill_samples_health_until_each_batch_is_processed(spark):
    batch_dfs = [make_df(spark, batch, ENVELOPE) for batch in (FIRST_PART, SECOND_PART)]
    samples = collect_sorted_rows(
        run_monitoring_drill(batch_dfs), "sampled_at", "handled", "backlog"
    )
    assert {handled + backlog for _, handled, backlog in samples} == {4, 10}
    assert samples[-1][1:] == (10, 0)
    assert not spark.streams.active


@contextmanager
def live_job(run: StreamRun, warehouse: Warehouse, options: JobOptions, **changes):
    """Run the ride job in a background thread, consuming its subscription until the `with` block exits."""
    live_run = replace(run, until=StopCondition.STOPPED, trigger_seconds=1, **changes)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(run_ride_job, live_run, warehouse, options)
        try:
            yield job
        finally:
            for query in run.spark.streams.active:
                query.stop()
        job.result()


def wait_until(job, condition, timeout_seconds: int = 120) -> None:
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert not job.done(), job.result()
        assert time.monotonic() < deadline
        time.sleep(0.3)

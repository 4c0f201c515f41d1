"""Tests for how many times the main job scans its input. All messages and errors are synthetic."""

import random
from dataclasses import replace

import pytest

from curbside.operators.arrivals import arrival_by_log, with_delivery_clock
from curbside.operators.parsing import stops_and_rejects
from curbside.schemas import DELIVERY, ENVELOPE, REQUIRED_FIELDS
from curbside.sessions import use_default_settings
from curbside.sources.subscriptions import FileSubscription, DeliveryOrder
from curbside.sources.warehouse import Warehouse
from curbside.streaming import progress
from curbside.streaming.checkpoints import Checkpoint
from curbside.streaming.ride_job import JobOptions, run_ride_job
from curbside.streaming.runner import StreamRun, StopCondition
from tests.awkward_data import generate_edge_case_messages
from tests.builders import add_parquet_file, at, make_df, make_message
from tests.comparing import collect_sorted_rows

EDGE_CASE_PARTS = [
    [
        make_message("stop", at(minutes=1), ride_id="a"),
        make_message("stop", at(minutes=1), ride_id="a"),
        make_message("no ride", at(minutes=2), ride_id=None),
        make_message("no payload", at(minutes=3), None),
        make_message("no status", at(minutes=4), ride_status=None),
        make_message("changes", at(minutes=5), ride_status="enroute"),
        make_message("no time", at(), ride_status="enroute") | {"publish_time": None},
        make_message(None, at(minutes=6), ride_status="enroute"),
    ],
    [
        make_message("stop", at(minutes=1), ride_id="a"),
        make_message("changes", at(minutes=5), ride_id="b"),
        make_message(None, at(minutes=7), ride_id="c"),
        make_message("early", at(minutes=8), ride_status="enroute"),
        make_message("closes", at(hours=1), ride_status="enroute"),
        make_message("behind", at(minutes=9), ride_status="enroute"),
        make_message("straggler", at(minutes=10), ride_id="d"),
    ],
    [],
]

# Status counts, ingested ride IDs, rejected message IDs and late message IDs.
EXPECTED_STORED = {
    DeliveryOrder.LOG: ([3], [None, "a", "c", "d"], ["no payload"], ["straggler"]),
    DeliveryOrder.BATCHES: ([5], [None, "a", "b", "c", "d"], ["no payload"], []),
}
EXPECTED_SCANS = {DeliveryOrder.LOG: 2, DeliveryOrder.BATCHES: 1}


class RideJobHarness:
    """Test harness that restarts the main job for each batch of delivered messages."""

    def __init__(self, spark, folder, order):
        self.inbox, self.delivered = folder / "inbox", 0
        subscription = FileSubscription(str(self.inbox), order=order)
        self.run = StreamRun(spark, subscription, str(folder / "job"))
        self.warehouse = Warehouse(spark, str(folder / "warehouse")).create()

    def deliver(self, messages: list[dict]) -> None:
        deliveries = [
            row
            | {
                "delivery_time": at(minutes=20 * delivery_id),
                "delivery_id": delivery_id,
            }
            for delivery_id, row in enumerate(messages, self.delivered)
        ]
        self.delivered += len(messages)
        add_parquet_file(self.inbox, deliveries, DELIVERY)
        run = replace(self.run, until=StopCondition.CAUGHT_UP)
        run_ride_job(run, self.warehouse, JobOptions(raw_messages=True))

    def stored(self) -> tuple[list, ...]:
        column_by_table = {
            self.warehouse.status_counts: "count",
            self.warehouse.filtered_records: "ride_id",
            self.warehouse.rejected_messages: "message_id",
            self.warehouse.late_messages: "message_id",
        }
        return tuple(
            [
                row[0]
                for row in collect_sorted_rows(table.read(), column_by_table[table])
            ]
            for table in column_by_table
        )


@pytest.fixture
def rows_read(monkeypatch) -> list[int]:
    """Record the number of input rows read by each micro-batch."""
    counts, original_after = [], progress._after

    def record_input_rows(previous, report):
        counts.append(report.numInputRows)
        return original_after(previous, report)

    monkeypatch.setattr(progress, "_after", record_input_rows)
    return counts


@pytest.mark.parametrize("order", EXPECTED_STORED)
def test_clock_requires_no_extra_scan_with_edge_case_rows(
    spark, tmp_path, rows_read, order
):
    job = RideJobHarness(spark, tmp_path, order)
    for batch in EDGE_CASE_PARTS:
        job.deliver(batch)
    assert job.stored() == EXPECTED_STORED[order]
    assert rows_read == [
        EXPECTED_SCANS[order] * len(batch) for batch in EDGE_CASE_PARTS
    ]


@pytest.mark.parametrize("order", EXPECTED_STORED)
def test_job_resumes_from_checkpoint_with_separate_clock_scan(
    spark, tmp_path, monkeypatch, order
):
    job = RideJobHarness(spark, tmp_path, order)
    with monkeypatch.context() as patch:
        patch.setattr(Checkpoint, "scans_beats_apart", lambda _: True)
        job.deliver(EDGE_CASE_PARTS[0])
    job.deliver(EDGE_CASE_PARTS[1])
    assert job.stored() == EXPECTED_STORED[order]


def test_flagging_preserves_all_rows_and_matches_filtering(spark):
    rows = [*generate_edge_case_messages(random.Random(1)), *EDGE_CASE_PARTS[0]]
    messages_df = make_df(spark, rows, ENVELOPE)
    column_names = ("message_id", *REQUIRED_FIELDS, "reason")
    flagged_rows = collect_sorted_rows(
        stops_and_rejects(messages_df, "is_other"), *column_names, "is_other"
    )
    assert len(flagged_rows) == len(rows)
    retained_rows = [row[:-1] for row in flagged_rows if not row[-1]]
    assert retained_rows == collect_sorted_rows(
        stops_and_rejects(messages_df), *column_names
    )
    assert {value for row in flagged_rows if row[-1] for value in row[1:-1]} == {None}


def test_delivery_clock_plan_has_two_scans_and_one_join(spark, tmp_path):
    hours = [(None, 1), (0, 0), (0, 3), (0.5, 2), (1, None), (5, 4), (5.5, 0)]
    rows = [
        {
            "delivery_id": delivery_id,
            "delivery_time": None if delivery_hour is None else at(delivery_hour),
            "publish_time": None if publish_hour is None else at(publish_hour),
        }
        for delivery_id, (delivery_hour, publish_hour) in enumerate(hours)
    ]
    log_df = make_df(spark, rows, DELIVERY).select(
        "delivery_id", "publish_time", arrival_by_log()
    )
    log_df.write.parquet(str(tmp_path / "log"))
    with use_default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = with_delivery_clock(spark.read.parquet(str(tmp_path / "log")))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    clocks = collect_sorted_rows(result_df, "delivery_id", "clock")
    assert clocks == [
        (1, at(1)),
        (2, at(3)),
        (3, at(3)),
        (4, at(3)),
        (5, at(4)),
        (6, at(4)),
    ]
    assert (plan.count("FileScan"), plan.count("Join ")) == (2, 1)

"""Tests for how the main job distributes batch writes. All messages and errors are synthetic."""

from collections import Counter
from contextlib import nullcontext

from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql.types import StructType

from curbside.schemas import BINARY, BOOLEAN, PARSED_MESSAGES, STRING, TIME, columns
from curbside.sources.shipping import distribute_package
from curbside.sources.subscriptions import FileSubscription
from curbside.sources.warehouse import Warehouse
from curbside.streaming import closing, ride_job
from curbside.streaming.runner import StreamRun
from tests.builders import at
from tests.comparing import collect_sorted_rows

BATCH = StructType(
    [
        *PARSED_MESSAGES,
        *columns(reason=STRING, data=BINARY, is_beat=BOOLEAN, processed=TIME),
    ]
)


def test_small_outputs_are_written_as_single_files_without_losing_scan_parallelism(
    spark, tmp_path, monkeypatch
):
    base_row = {"publish_time": at(), "is_beat": False, "processed": at()}
    partitions = [
        [
            base_row
            | {
                "message_id": f"stop-{ride_id}",
                "ride_id": ride_id,
                "ride_status": "pickup",
            },
            base_row
            | {"message_id": f"bad-{ride_id}", "reason": "not_json", "data": b"{"},
            *[{"publish_time": at(), "is_beat": True}] * 8,
        ]
        for ride_id in "abcd"
    ]
    rows_per_task = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def track_rows_read(partition):
        rows_per_task.add(Counter({TaskContext.get().taskAttemptId(): len(partition)}))
        return partition

    batch_df = (
        spark.sparkContext.parallelize(partitions, len(partitions))
        .flatMap(track_rows_read)
        .toDF(BATCH)
    )
    monkeypatch.setattr(closing, "ROWS_PER_FILE", 10)
    # Disable caching so every task that scans the batch is recorded in `rows_per_task`.
    monkeypatch.setattr(ride_job, "cached", nullcontext)
    monkeypatch.setattr(
        ride_job,
        "take_messages",
        lambda run, choose, names, sink, **_: sink(batch_df, "only"),
    )
    distribute_package(spark)
    run = StreamRun(
        spark, FileSubscription(str(tmp_path / "inbox")), str(tmp_path / "job")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).create()
    ride_job.run_ride_job(run, warehouse, ride_job.JobOptions(raw_messages=True))

    assert set(rows_per_task.value.values()) == {10}
    (segment,) = (tmp_path / "job" / "segments").iterdir()
    expected_rides = [(ride_id,) for ride_id in "abcd"]
    assert (
        collect_sorted_rows(spark.read.parquet(str(segment)), "ride_id")
        == expected_rides
    )
    assert (
        collect_sorted_rows(warehouse.filtered_records.read(), "ride_id")
        == expected_rides
    )
    rejected_ids = collect_sorted_rows(warehouse.rejected_messages.read(), "message_id")
    assert rejected_ids == [(f"bad-{ride_id}",) for ride_id in "abcd"]
    assert len(list(segment.glob("*.parquet"))) == 1
    assert len(warehouse.filtered_records.read().inputFiles()) == 1
    assert len(warehouse.rejected_messages.read().inputFiles()) == 1

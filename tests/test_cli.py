"""End-to-end CLI tests, from table creation to audit and repair. All inputs are synthetic."""

import os
import subprocess
import sys
from datetime import UTC, datetime
from pathlib import Path

import pytest

from curbside.catalog import QUERIES, STREAM_JOBS
from curbside.cli import build_parser, main
from curbside.schemas import FILTERED_RECORDS, STATUS_COUNTS
from curbside.sources.warehouse import Warehouse
from tests.builders import ABSENT, add_parquet_file, at, make_message, make_payload
from tests.comparing import collect_sorted_rows

SMALL_SESSION = {
    "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"
}


def curbside(command: str, *flags: str, **options) -> None:
    option_args = [
        f"--{name.replace('_', '-')}={value}" for name, value in options.items()
    ]
    main([*command.split(), *flags, *option_args])


@pytest.fixture
def folder(spark, tmp_path):
    curbside("create-tables", warehouse=tmp_path / "warehouse")
    return tmp_path / "warehouse"


def make_status_count(count, start, end):
    return {
        "ride_status": "pickup",
        "count": count,
        "window_start": start,
        "window_end": end,
    }


def test_run_job_and_reconcile_tables(spark, tmp_path, folder, capsys):
    job_options = {"subscription": tmp_path / "inbox", "checkpoint": tmp_path / "job"}
    messages = [
        make_message(f"m{second}", at(seconds=second)) for second in (1, 40, 50, 70)
    ]
    add_parquet_file(tmp_path / "inbox", messages)
    curbside(
        "run",
        "--deduplicate",
        "--raw-messages",
        **job_options,
        warehouse=folder,
        window_length=60,
        purge="2024-03-09T00:00:30",
        until="end",
    )
    curbside("query reconcile_status_counts", data=folder, output=tmp_path / "audit")
    audit_df = spark.read.parquet(str(tmp_path / "audit"))
    audit_rows = collect_sorted_rows(audit_df, "window_start", "stored", "recomputed")
    assert audit_rows == [(at(), 1, 2), (at(minutes=1), 1, 1)]

    curbside("health", **job_options)
    assert "handled_per_second" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_post_messages_and_query_results_with_sql(spark, tmp_path, folder, file_format):
    source_options = {"subscription": tmp_path / "inbox", "format": file_format}
    payloads = [make_payload(passenger_count=count).decode() for count in (5, 1)]
    curbside("post", *payloads, "no payload", **source_options)
    job_options = {"checkpoint": tmp_path / "job", "warehouse": folder, "until": "end"}
    curbside("run", "--deduplicate", **source_options, **job_options)
    query = """
        SELECT sum_passengers, (SELECT reason FROM rejected_messages) AS reason
        FROM passenger_counts"""
    curbside("sql", query, data=folder, output=tmp_path / "answer")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (5, "not_json")
    ]


def test_stream_accepts_job_specific_options(spark, tmp_path):
    messages = [
        make_message("m1", at(), tip=1.5),
        make_message("m2", at(), ride_id="b", tip=2),
    ]
    add_parquet_file(tmp_path / "inbox", messages)
    curbside(
        "stream field-totals",
        subscription=tmp_path / "inbox",
        checkpoint=tmp_path / "job",
        target=tmp_path / "tips",
        field="tip",
        total="tips",
        status="pickup",
        until="end",
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "tips")), "rides", "tips"
    ) == [(2, 3.5)]


def test_repair_is_idempotent(spark, folder):
    unaffected_row = make_status_count(9, at(5), at(6))
    incorrect_rows = [
        make_status_count(7, at(), at(1)),
        make_status_count(1, at(minutes=59), at(1)),
    ]
    add_parquet_file(
        folder / "status_counts.parquet",
        [*incorrect_rows, unaffected_row, unaffected_row],
        STATUS_COUNTS,
    )
    pickup = {"ride_id": "a", "ride_status": "pickup"}
    records = [pickup | {"timestamp": at(hours)} for hours in (0, 0.5, 2)]
    add_parquet_file(folder / "filtered_records.parquet", records, FILTERED_RECORDS)
    for _ in range(2):
        curbside("repair", warehouse=folder)
        stored_df = spark.read.parquet(str(folder / "status_counts.parquet"))
        counts = collect_sorted_rows(stored_df, "window_start", "count")
        assert counts == [(at(), 1), (at(2), 1), (at(5), 9), (at(5), 9)]


def test_backfill_validates_input_and_overwrites_only_affected_hours(
    spark, tmp_path, folder
):
    existing_rows = [
        make_status_count(7, at(), at(1)),
        make_status_count(9, at(5), at(6)),
    ]
    add_parquet_file(folder / "status_counts.parquet", existing_rows, STATUS_COUNTS)
    lines = [
        make_payload(passenger_count=None),
        make_payload(passenger_count=5),
        make_payload(passenger_count=3),
        make_payload(ride_id="b", passenger_count=2.5),
        make_payload(ride_id="c") + b" trailing",
        make_payload(ride_id="d").replace(b'"d"', b'"\xff"'),
        make_payload(ride_id="e", timestamp=None),
    ]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "day.jsonl").write_bytes(b"\n".join(lines))
    for _ in range(2):
        curbside("backfill", warehouse=folder, archive=tmp_path / "archive")
        totals_df = Warehouse(spark, folder).stored_totals()
        totals = collect_sorted_rows(
            totals_df, "window_start", "count", "sum_passengers"
        )
        assert totals == [(at(), 1, 3), (at(5), 9, None)]
        for table_name, expected_count in (
            ("status_counts", 2),
            ("passenger_counts", 1),
        ):
            assert (
                spark.read.parquet(str(folder / f"{table_name}.parquet")).count()
                == expected_count
            )


def test_recover_is_idempotent_after_purge_and_run_into_named_table(spark, tmp_path):
    table_name = f"sums_{tmp_path.name}"
    source_options = {"subscription": tmp_path / "inbox"}
    job_options = {"checkpoint": tmp_path / "job"}
    table_options = {
        "warehouse": tmp_path / "warehouse",
        "passenger_counts": table_name,
    }
    messages = [
        make_message("purged", at(-1)),
        make_message("valid", at(minutes=5), passenger_count=1),
        make_message(
            "earlier", at(minutes=1), b"[" + make_payload(passenger_count=6) + b" ]"
        ),
        make_message("untouched", at(1), passenger_count=3),
        make_message("untimed", at(2), timestamp=ABSENT, passenger_count=4),
        make_message(
            "two", at(2), b"[" + make_payload() + b"," + make_payload() + b"]"
        ),
        make_message("hopeless", at(2), timestamp=ABSENT, passenger_count=2.5),
    ]
    add_parquet_file(tmp_path / "inbox", messages)
    curbside("create-tables", **table_options)
    curbside("purge", **source_options, **job_options, before="2024-03-09")
    curbside(
        "run",
        "--deduplicate",
        **source_options,
        **job_options,
        **table_options,
        until="end",
    )
    assert collect_sorted_rows(spark.table(table_name), "sum_passengers") == [
        (1,),
        (3,),
    ]
    for _ in range(2):
        curbside("recover", "--deduplicate", **source_options, **table_options)
        sums = collect_sorted_rows(
            spark.table(table_name), "window_start", "sum_passengers"
        )
        assert sums == [(at(), 6), (at(1), 3), (at(2), 4)]
        rejected_df = Warehouse(
            spark, table_options["warehouse"]
        ).rejected_messages.read()
        assert collect_sorted_rows(rejected_df, "message_id") == [
            ("hopeless",),
            ("two",),
        ]


def test_logs_every_rejected_message_in_full_and_every_window(tmp_path, folder):
    long_payload = b"long " * 1000
    invalid_messages = [make_message(f"bad-{i}", at(), b"\n?") for i in range(1200)]
    stops = [make_message(f"stop-{i}", at(seconds=i)) for i in range(1100)]
    add_parquet_file(
        tmp_path / "inbox",
        [*invalid_messages, make_message("long", at(), long_payload), *stops],
    )
    path_args = (
        f"--subscription={tmp_path / 'inbox'}",
        "--checkpoint=job",
        f"--warehouse={folder}",
    )
    # Executors log to their own stderr, which can only be captured by running in a subprocess.
    stderr = subprocess.run(
        [
            sys.executable,
            "-m",
            "curbside",
            "run",
            *path_args,
            "--window-length=1",
            "--until=end",
        ],
        cwd=tmp_path,
        env=os.environ
        | {"PYTHONPATH": str(Path(__file__).parents[1]), **SMALL_SESSION},
        capture_output=True,
        text=True,
        check=True,
        timeout=600,
    ).stderr
    expected_error = r"as not_json (Expecting value: line 2 column 1 (char 1)): b'\n?'"
    assert stderr.count(expected_error) == len(invalid_messages)
    assert repr(long_payload) in stderr
    assert stderr.count("pickup: counted 1, dropped 0 duplicates") == len(stops)


def test_compaction_partitions_by_day_and_overwrites_output(spark, tmp_path, folder):
    records = [
        {"ride_id": ride_id, "ride_status": "pickup", "processed": at(hours)}
        for ride_id, hours in [("a", 1), ("a", 30), ("b", 30)]
    ]
    add_parquet_file(folder / "filtered_records.parquet", records, FILTERED_RECORDS)
    for _ in range(2):
        curbside(
            "query compact_filtered_records", data=folder, target=tmp_path / "compact"
        )
    compacted_df = spark.read.parquet(str(tmp_path / "compact"))
    assert collect_sorted_rows(compacted_df, "ride_id", "processed") == [
        ("a", at(1)),
        ("b", at(30)),
    ]
    partition_dirs = sorted(path.split("/")[-2] for path in compacted_df.inputFiles())
    assert partition_dirs == ["day=2024-03-09", "day=2024-03-10"]


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="status_counts.parquet does not exist"):
        curbside(
            "run",
            warehouse=tmp_path,
            subscription=tmp_path,
            checkpoint=tmp_path / "job",
        )


def test_purge_flag_without_value_defaults_to_now():
    before = datetime.now(UTC)
    path_args = ["--warehouse=w", "--subscription=s", "--checkpoint=c"]
    args = build_parser().parse_args(["run", *path_args, "--purge"])
    assert before <= args.purge <= datetime.now(UTC)


@pytest.mark.parametrize(
    ("command", "names"), [("query", QUERIES), ("stream", STREAM_JOBS)]
)
def test_help_lists_all_queries_and_stream_jobs(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(names) <= set(help_tokens)

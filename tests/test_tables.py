"""Tests for output tables, scratch storage and subscriptions. Payloads, hosts and failures are synthetic."""

import base64
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import col, raise_error

from curbside.schemas import ENVELOPE, LONG, STATUS_COUNTS, STRING, columns
from curbside.sources.locations import Location
from curbside.sources.subscriptions import (
    FileSubscription,
    KafkaSubscription,
    kafka_to_envelopes,
)
from curbside.sources.tables import CatalogTable, Table, TableError
from curbside.sources.workspace import (
    materialize,
    get_shared_folder,
    materialize_temporarily,
)
from curbside.streaming.relay import run_relay
from curbside.streaming.replays import replay
from curbside.streaming.runner import StreamRun, StopCondition
from tests.builders import add_parquet_file, at, make_df, make_message
from tests.comparing import collect_sorted_rows

SCHEMA = columns(key=STRING, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    """Return a table backed by a plain Parquet directory that an external writer populated."""
    add_parquet_file(tmp_path / "table", [{"key": "old", "value": 1}], SCHEMA)
    return Table(spark, tmp_path / "table", SCHEMA)


@pytest.fixture
def rows(spark):
    return make_df(spark, [("a", 2), ("b", 3)], SCHEMA).repartition(2)


def with_injected_failure(df):
    return df.withColumn("value", raise_error("made-up failure").cast("long"))


def test_writes_do_not_create_missing_table(spark, tmp_path, rows):
    missing_table = Table(spark, tmp_path / "missing", SCHEMA)
    operations = (
        missing_table.require,
        lambda: missing_table.append(rows, "w"),
        lambda: missing_table.replace(rows),
    )
    for operation in operations:
        with pytest.raises(TableError, match="does not exist"):
            operation()
    assert not list(tmp_path.iterdir())


def test_schema_mismatch_is_rejected(spark, table, rows):
    with pytest.raises(TableError, match="stored rows"):
        Table(spark, table.location, columns(key=STRING, value=STRING)).require()
    with pytest.raises(TableError, match="written rows"):
        table.append(rows.drop("value"), "w")


def test_committed_append_is_recomputed_only_for_streaming_batches(table, rows):
    table.append(rows, "w")
    table.append(with_injected_failure(rows), "w")
    table.append_batch(rows, "w")
    with pytest.raises(Exception, match="made-up failure"):
        table.append_batch(with_injected_failure(rows), "w")
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 3), ("old", 1)]


def test_table_is_readable_as_plain_parquet_after_appends(spark, table, rows):
    table.append(rows, "first")
    table.append(rows.select("value", "key"), "second")
    stored_rows = collect_sorted_rows(spark.read.parquet(str(table.location)))
    assert stored_rows == [("a", 2), ("a", 2), ("b", 3), ("b", 3), ("old", 1)]


def test_append_retry_is_idempotent_at_any_failure_point(table, rows, monkeypatch):
    with pytest.raises(Exception, match="made-up failure"):
        table.append(with_injected_failure(rows), "w")
    assert collect_sorted_rows(table.read()) == [("old", 1)]

    original_insert = Table._insert
    duplicated_df = rows.union(rows)

    def insert_partially_and_fail(writer, df, options):
        original_insert(writer, df.orderBy("key").limit(3), options)
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Table, "_insert", insert_partially_and_fail)
        table.append(duplicated_df, "w")
    table.append(rows.filter("key = 'b'"), "w-other")

    for _ in range(2):
        table.append(duplicated_df, "w")
        assert collect_sorted_rows(table.read()) == [("a", 2)] * 2 + [("b", 3)] * 3 + [
            ("old", 1)
        ]


def test_concurrent_appends_write_all_rows(spark, table, rows):
    def append(job_index):
        job_df = rows.withColumn("value", col("value") * job_index)
        Table(spark, table.location, SCHEMA).append(job_df, f"job-{job_index}")

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(append, range(12)))
    assert table.read().count() == 1 + 12 * 2


def test_empty_append_adds_no_file(table, rows):
    table.append(rows.filter("value > 9"), "w")
    assert len(table.read().inputFiles()) == 1


def test_failed_replace_leaves_table_unchanged(table, rows):
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_injected_failure(rows))
    assert collect_sorted_rows(table.require().read()) == [("old", 1)]
    table.replace(rows)
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(with_injected_failure(rows))
    assert collect_sorted_rows(table.require().read()) == [("a", 2), ("b", 3)]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_next_run_completes_interrupted_replace(spark, table, rows, monkeypatch, moves):
    original_move = Location.move_to
    allowed_moves = iter(range(moves))

    def move_or_fail(source, target):
        if next(allowed_moves, None) is None:
            raise OSError("made-up failure")
        original_move(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        table.replace(rows, "w")
    reopened_table = Table(spark, table.location, SCHEMA).create()
    reopened_table.replace(with_injected_failure(rows), "w")
    assert collect_sorted_rows(spark.read.parquet(str(table.location))) == [
        ("a", 2),
        ("b", 3),
    ]


def test_replace_aborts_on_concurrent_append(spark, table, rows, monkeypatch):
    def simulate_concurrent_append(_, df):
        Table(spark, table.location, SCHEMA).append(rows.filter("key = 'a'"), "w")
        return df

    monkeypatch.setattr(Table, "_rebalanced", simulate_concurrent_append)
    with pytest.raises(TableError, match="appended to meanwhile"):
        table.replace(rows)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("old", 1)]


def test_upsert_replaces_by_key_and_later_appends_are_visible(spark, table, rows):
    table.append(rows, "w")
    table.upsert(make_df(spark, [("a", 20), (None, 4)], SCHEMA), ["key"])
    table.upsert(make_df(spark, [(None, 40)], SCHEMA), ["key"])
    table.append(rows, "w")
    table.append(rows.filter("key = 'b'"), "later")
    assert collect_sorted_rows(table.read()) == [
        (None, 40),
        ("a", 20),
        ("b", 3),
        ("b", 3),
        ("old", 1),
    ]


def test_writer_removes_only_its_own_superseded_files(spark, tmp_path, table, rows):
    def get_parquet_filenames():
        return {path.name for path in tmp_path.rglob("*.parquet")}

    table.replace(rows)
    initial_files = get_parquet_filenames()
    reopened_table = Table(spark, table.location, SCHEMA)
    for _ in range(6):
        reopened_table.replace(rows.coalesce(1))
    assert initial_files <= get_parquet_filenames()
    assert len(get_parquet_filenames() - initial_files) == 1 + 2


@pytest.mark.parametrize("kind", [Table, CatalogTable])
def test_upsert_is_visible_to_external_readers_and_preserves_unaffected_partitions(
    spark, tmp_path, kind
):
    def make_counts_df(*pairs):
        return make_df(
            spark,
            [("pickup", count, window_start) for window_start, count in pairs],
            STATUS_COUNTS,
        )

    path_or_name = (
        tmp_path / "counts" if kind is Table else f"counts_{uuid.uuid4().hex}"
    )
    table = kind(spark, path_or_name, STATUS_COUNTS).create()
    for _ in range(2):
        table.append(
            make_counts_df((at(), 1), (at(24), 2), (at(25), 3), (at(48), 4), (None, 5)),
            "w",
        )
    table_dir = Path(str(table.location).removeprefix("file:"))
    unaffected_partition_files = list(table_dir.glob("day=2024-03-09/w.part*"))

    for _ in range(2):
        table.upsert(
            make_counts_df((at(24), 20), (at(72), 60), (None, 50)), ["window_start"]
        )
        table.delete(make_counts_df((at(48), 0)), ["window_start"])
        spark_df = (
            spark.read.parquet(str(path_or_name))
            if kind is Table
            else spark.table(path_or_name)
        )
        duckdb_rows = duckdb.sql(
            f"SELECT count FROM '{table_dir}/**/*.parquet' ORDER BY 1"
        ).fetchall()
        assert (
            collect_sorted_rows(spark_df, "count")
            == duckdb_rows
            == [(1,), (3,), (20,), (50,), (60,)]
        )
    assert unaffected_partition_files and all(
        path.exists() for path in unaffected_partition_files
    )


def test_catalog_table_must_exist_and_match_schema(spark, rows):
    table_name = f"table_{uuid.uuid4().hex}"
    with pytest.raises(TableError, match="does not exist"):
        CatalogTable(spark, table_name, SCHEMA).append(rows, "w")
    assert not spark.catalog.tableExists(table_name)

    rows.select("value", "key").write.saveAsTable(table_name)
    with pytest.raises(TableError, match="stored rows"):
        CatalogTable(spark, table_name, STATUS_COUNTS).require()
    assert spark.table(table_name).count() == 2
    for write_id in ("one", "other"):
        CatalogTable(spark, table_name, SCHEMA).require().append(
            rows.coalesce(1), write_id
        )
    assert (
        collect_sorted_rows(spark.table(table_name)) == [(2, "a")] * 3 + [(3, "b")] * 3
    )
    file_prefixes = {
        Path(path).name.partition(".")[0]
        for path in spark.table(table_name).inputFiles()
    }
    assert {"one", "other"} < file_prefixes


def test_scratch_tables_are_written_to_shared_folder(spark, rows):
    shared_folder_name = get_shared_folder(spark).name
    assert all(
        f"/{shared_folder_name}/" in path
        for path in materialize(rows, "test").inputFiles()
    )
    with materialize_temporarily(spark, rows) as materialized_df:
        assert collect_sorted_rows(materialized_df) == collect_sorted_rows(rows)
        temp_file = Location(spark, materialized_df.inputFiles()[0])
    assert not temp_file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert str(get_shared_folder(cluster_session)) == "hdfs:///shared"


def test_json_file_subscription_preserves_envelopes(spark, tmp_path):
    envelope = make_message("m1", at(micros=123000), b"\xff not text") | {
        "attributes": {"gateway": "g"}
    }
    json_record = envelope | {
        "publish_time": envelope["publish_time"].isoformat(),
        "data": base64.b64encode(envelope["data"]).decode(),
    }
    json_file = tmp_path / "posted [1].json"
    json_file.write_text(f"{json.dumps(json_record)}\n" * 2)
    run = StreamRun(
        spark,
        FileSubscription(str(json_file), "json"),
        str(tmp_path / "job"),
        StopCondition.END,
    )
    assert collect_sorted_rows(replay(run, run_relay, ENVELOPE)) == [
        ("m1", at(micros=123000), [("gateway", "g")], b"\xff not text")
    ]


def test_kafka_records_convert_to_envelopes_in_offset_order(spark):
    kafka_df = spark.createDataFrame(
        [
            (b"ninth", "rides", 0, 9, at(), [("tag", b"old"), ("tag", b"new")]),
            (None, "rides", 0, 10, at(), None),
        ],
        "value binary, topic string, partition int, offset long, timestamp timestamp, "
        "headers array<struct<key:string, value:binary>>",
    )
    envelopes_df = kafka_to_envelopes(kafka_df)
    assert envelopes_df.schema.simpleString() == ENVELOPE.simpleString()
    contents = [row[1:] for row in collect_sorted_rows(envelopes_df)]
    assert contents == [(at(), [("tag", "new")], b"ninth"), (at(), None, None)]


def test_kafka_options_can_be_overridden():
    subscription = KafkaSubscription(
        "broker:9092", "rides", 5, {"startingOffsets": "latest"}
    )
    options = subscription.connector_options()
    assert (options["maxOffsetsPerTrigger"], options["startingOffsets"]) == (
        "5",
        "latest",
    )


def test_purge_sets_kafka_starting_timestamp():
    options = KafkaSubscription("broker:9092", "rides").connector_options(
        since=at(seconds=1.5)
    )
    assert options["startingTimestamp"] == "1709942401500"
    assert "startingOffsets" not in options

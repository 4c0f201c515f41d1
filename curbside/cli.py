"""Command-line interface. Set cluster size, credentials and similar options via `spark-submit`."""

import argparse
import inspect
import logging
import os
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import Any, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from curbside.catalog import QUERIES, STREAM_JOBS
from curbside.operators.windows import HOURLY, Windows
from curbside.plans.maintenance.recount import backfill_archive, repair_counts
from curbside.plans.maintenance.recovery import recover_messages
from curbside.schemas import FILTERED_RECORDS
from curbside.sessions import PARQUET_TIMESTAMP_SETTINGS, use_default_settings
from curbside.sources.datasets import register_views
from curbside.sources.subscriptions import (
    FileSubscription,
    KafkaSubscription,
    DeliveryOrder,
)
from curbside.sources.tables import Table, TableError
from curbside.sources.warehouse import RESULT_TABLES, Warehouse
from curbside.streaming.checkpoints import CheckpointError
from curbside.streaming.health import get_subscription_health
from curbside.streaming.ride_job import JobOptions, run_ride_job
from curbside.streaming.runner import StreamRun, StopCondition
from curbside.streaming.window_jobs import field_totals_schema, run_field_totals

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbside").setLevel(args.log_level)
    spark = SparkSession.builder.getOrCreate()
    try:
        with use_default_settings(spark, PARQUET_TIMESTAMP_SETTINGS):
            args.command(spark, args)
    except (TableError, CheckpointError) as error:
        raise SystemExit(f"curbside: {error}") from error


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="curbside", description="Ride-status analytics on Spark."
    )
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    _add_warehouse(_add_command(subparsers, "create-tables", _create_tables))

    run_parser = _add_command(subparsers, "run", _run)
    _add_warehouse(run_parser)
    _add_stream_options(run_parser)
    _add_counting_options(run_parser)
    run_parser.add_argument(
        "--raw-messages", action="store_true", help="also land every stop"
    )
    run_parser.add_argument(
        "--close-after",
        type=int,
        default=JobOptions.close_after_seconds,
        metavar="SECONDS",
        help="store a window this long after the feed has passed its end (default: at once)",
    )

    purge_parser = _add_command(subparsers, "purge", _purge)
    _add_subscription(purge_parser)
    _add_checkpoint(purge_parser)
    purge_parser.add_argument(
        "--before", type=parse_timestamp, metavar="TIME", help="default: now"
    )

    post_parser = _add_command(subparsers, "post", _post)
    _add_subscription(post_parser)
    post_parser.add_argument("payloads", nargs="+", type=os.fsencode, metavar="PAYLOAD")

    sql_parser = _add_command(subparsers, "sql", _sql)
    _add_data_options(sql_parser)
    sql_parser.add_argument("statement")

    health_parser = _add_command(subparsers, "health", _health)
    _add_subscription(health_parser)
    _add_checkpoint(health_parser)
    health_parser.add_argument(
        "--samples", type=int, default=1, help="how many samples to take"
    )
    health_parser.add_argument("--every", type=float, default=10, metavar="SECONDS")

    _add_warehouse(_add_command(subparsers, "repair", _repair))

    recover_parser = _add_command(subparsers, "recover", _recover)
    _add_warehouse(recover_parser)
    _add_subscription(recover_parser)
    _add_counting_options(recover_parser)

    backfill_parser = _add_command(subparsers, "backfill", _backfill)
    _add_warehouse(backfill_parser)
    backfill_parser.add_argument(
        "--archive", required=True, help="folder of JSON-lines payloads"
    )

    stream_parser = subparsers.add_parser(
        "stream", help="Run one of the other streaming jobs."
    )
    job_subparsers = stream_parser.add_subparsers(
        dest="name", required=True, metavar="JOB"
    )
    for name, (function, _) in STREAM_JOBS.items():
        job_parser = _add_command(
            job_subparsers, name, _run_stream_job, described_by=function
        )
        job_parser.add_argument(
            "--target", required=True, help="the job's table, created if absent"
        )
        _add_stream_options(job_parser)
        _add_specific_options(job_parser, function)

    query_parser = subparsers.add_parser(
        "query", help="Run a report or a replay on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="QUERY"
    )
    for name, function in QUERIES.items():
        report_parser = _add_command(
            query_subparsers, name, _run_query, described_by=function
        )
        _add_data_options(report_parser)
        _add_specific_options(report_parser, function)
    return parser


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp or `now`, defaulting to UTC if no offset is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _create_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the ride job's empty tables."""
    _build_warehouse(spark, args).create()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the ride job: count trips and passengers per window, and quarantine rejected messages."""
    options = JobOptions(
        _build_windows(args), args.deduplicate, args.raw_messages, args.close_after
    )
    run_ride_job(_build_stream_run(spark, args), _build_warehouse(spark, args), options)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Advance a stopped job's subscription position to skip the backlog."""
    StreamRun(spark, _build_file_subscription(args), args.checkpoint).purge(args.before)


def _post(spark: SparkSession, args: argparse.Namespace) -> None:
    """Manually publish payloads to a test subscription."""
    _build_file_subscription(args).post(spark, args.payloads)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the tables in a data directory or warehouse."""
    register_views(spark, args.data)
    _write_or_show(spark.sql(args.statement), args)


def _health(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sample a job's throughput and backlog, printing one JSON line per sample."""
    run = StreamRun(spark, _build_file_subscription(args), args.checkpoint)
    for sample_index in range(args.samples):
        time.sleep(args.every if sample_index else 0)
        print(
            get_subscription_health(run).selectExpr("to_json(struct(*))").first()[0],
            flush=True,
        )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the stored status counts from the ingested records."""
    warehouse = _build_warehouse(spark, args)
    repair_counts(warehouse.status_counts, warehouse.filtered_records.read())


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess quarantined messages with adjusted rules and recompute the affected windows."""
    options = JobOptions(_build_windows(args), args.deduplicate)
    recover_messages(
        _build_warehouse(spark, args),
        _build_file_subscription(args).read(spark),
        options,
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill hourly trip and passenger counts from an archive of payloads."""
    backfill_archive(spark, args.archive, _build_warehouse(spark, args))


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job, schema = STREAM_JOBS[args.name]
    if job is run_field_totals:
        schema = field_totals_schema(args.total)
    target = Table(spark, args.target, schema).create()
    job(
        _build_stream_run(spark, args),
        target,
        **_resolve_specific_options(spark, job, args),
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = QUERIES[args.name]
    _write_or_show(
        query(spark, args.data, **_resolve_specific_options(spark, query, args)), args
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _build_stream_run(spark: SparkSession, args: argparse.Namespace) -> StreamRun:
    if args.kafka_servers:
        subscription = KafkaSubscription(
            args.kafka_servers, args.subscription, args.batch_limit
        )
    else:
        subscription = _build_file_subscription(
            args, batch_limit=args.batch_limit, order=DeliveryOrder(args.order)
        )
    return StreamRun(
        spark,
        subscription,
        args.checkpoint,
        until=StopCondition(args.until),
        lateness_seconds=args.lateness,
        memory_seconds=args.id_memory,
        purge_before=args.purge,
        trigger_seconds=args.trigger,
        wall_clock=args.wall_clock,
    )


def _build_file_subscription(args: argparse.Namespace, **options) -> FileSubscription:
    return FileSubscription(args.subscription, args.format, **options)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    table_names = {
        table: name for table in RESULT_TABLES if (name := getattr(args, table))
    }
    return Warehouse(spark, args.warehouse, table_names)


def _build_windows(args: argparse.Namespace) -> Windows:
    return Windows(args.window_length, args.window_offset, args.window_slide)


def _add_command(
    subparsers, name: str, command: Command, described_by: Callable | None = None
) -> argparse.ArgumentParser:
    description = inspect.getdoc(described_by or command)
    parser = subparsers.add_parser(
        name, help=description.split("\n\n")[0], description=description
    )
    parser.set_defaults(command=command)
    return parser


def _add_warehouse(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the ride job's tables"
    )
    for table in RESULT_TABLES:
        flag = f"--{table.replace('_', '-')}"
        parser.add_argument(
            flag, metavar="NAME", help=f"a catalog table to use as {table}"
        )


def _add_subscription(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--subscription", required=True, help="folder or file of envelopes"
    )
    parser.add_argument(
        "--format", default="parquet", choices=["parquet", "json", "orc"]
    )


def _add_checkpoint(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's progress"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    _add_subscription(parser)
    _add_checkpoint(parser)
    parser.add_argument(
        "--kafka-servers", help="read the subscription as a topic of these brokers"
    )
    parser.add_argument(
        "--order",
        default=DeliveryOrder.BATCHES.value,
        choices=[order.value for order in DeliveryOrder],
        help="what orders the deliveries: only the batches, the rows' positions, or a delivery log",
    )
    parser.add_argument(
        "--until",
        default=StopCondition.STOPPED.value,
        choices=[condition.value for condition in StopCondition],
        help="'caught-up' keeps open windows for the next run, 'end' closes them for good",
    )
    parser.add_argument(
        "--purge",
        nargs="?",
        const="now",
        type=parse_timestamp,
        metavar="TIME",
        help="discard the messages published before this time, or before now",
    )
    parser.add_argument(
        "--lateness",
        type=int,
        default=StreamRun.lateness_seconds,
        metavar="SECONDS",
        help="how long the other jobs' windows wait for stragglers (default: %(default)s)",
    )
    parser.add_argument(
        "--id-memory",
        type=int,
        default=StreamRun.memory_seconds,
        metavar="SECONDS",
        help="how long after its first delivery a message is recognised (default: %(default)s)",
    )
    parser.add_argument(
        "--trigger",
        type=float,
        default=StreamRun.trigger_seconds,
        metavar="SECONDS",
        help="least time between micro-batches (default: %(default)s)",
    )
    parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="close windows also while a live feed is silent",
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most files, or Kafka records, per batch"
    )


def _add_counting_options(parser: argparse.ArgumentParser) -> None:
    _add_window_options(parser)
    parser.add_argument(
        "--deduplicate", action="store_true", help="count a ride once per window"
    )


def _add_window_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--window-length", type=int, default=HOURLY.seconds, metavar="SECONDS"
    )
    parser.add_argument("--window-offset", type=int, default=0, metavar="SECONDS")
    parser.add_argument("--window-slide", type=int, metavar="SECONDS")


def _add_data_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of <table>.parquet")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--show", type=int, default=120, help="rows to print if there is no output"
    )


# Keyword arguments for `add_argument`, by parameter type.
_FLAG_SETTINGS: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    datetime: {"type": parse_timestamp},
    Sequence[int]: {"type": int, "nargs": "+"},
}


def _get_specific_parameters(function: Callable) -> list[tuple[str, Any, Any]]:
    """Return (name, type, default) for each job or query parameter after the two common ones."""
    type_hints = get_type_hints(function)
    parameters = list(inspect.signature(function).parameters.values())[2:]
    return [
        (parameter.name, type_hints[parameter.name], parameter.default)
        for parameter in parameters
    ]


def _add_specific_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, param_type, default in _get_specific_parameters(function):
        flag = f"--{name.replace('_', '-')}"
        if param_type is Windows:
            _add_window_options(parser)
        elif param_type is Table:
            parser.add_argument(flag, required=True, help="a table of landed rows")
        else:
            settings = _FLAG_SETTINGS[param_type]
            parser.add_argument(
                flag, default=default, help="default: %(default)s", **settings
            )


def _resolve_specific_options(
    spark: SparkSession, function: Callable, args: argparse.Namespace
) -> dict:
    options = {}
    for name, param_type, _ in _get_specific_parameters(function):
        if param_type is Windows:
            options[name] = _build_windows(args)
        elif param_type is Table:
            options[name] = Table(spark, getattr(args, name), FILTERED_RECORDS)
        else:
            options[name] = getattr(args, name)
    return options

"""Run queries, table builds, streams, compaction and retention from the command line."""

import argparse
import inspect
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import get_args

from tickwarden.catalog import BUILDS, QUERIES, STREAMS
from tickwarden.functions.times import HOUR
from tickwarden.plans.upkeep.retention import FACT_RETENTION, expire_tables
from tickwarden.session import build_session
from tickwarden.sinks.table import Table
from tickwarden.sources.feeds import Source
from tickwarden.streaming.journal import Journal
from tickwarden.streaming.runner import Pace
from tickwarden.workspace import scratch_space

# Parsers for `--set` values, by parameter type. Timestamps are ISO 8601 and durations are in seconds.
SETTING_PARSERS = {
    str: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: lambda seconds: timedelta(seconds=float(seconds)),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickwarden", description=__doc__)
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="describe all queries, builds and streams"
    ).set_defaults(run=_list)

    query = subparsers.add_parser("query", help="run a query over landed feeds")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir", help="folder with one <feed>.parquet per feed")
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are shown",
    )
    query.set_defaults(run=_query)

    build = subparsers.add_parser(
        "build", help="write a table, export or dashboard, or bring it up to date"
    )
    build.add_argument("name", choices=BUILDS, metavar="name")
    build.add_argument(
        "data_dir",
        help="folder of landed feeds, or of the stored tables that the job reads",
    )
    build.add_argument("--target", required=True, help="folder of the table")
    build.set_defaults(run=_build)

    stream = subparsers.add_parser("stream", help="run a streaming job")
    stream.add_argument("name", choices=STREAMS, metavar="name")
    stream.add_argument(
        "inputs",
        nargs="+",
        help="the job's source, then any further Parquet inputs it takes",
    )
    stream.add_argument("--target", required=True, help="folder for the job's tables")
    stream.add_argument(
        "--checkpoint", required=True, help="folder for the job's read positions"
    )
    source = stream.add_argument_group("how the source is read")
    source.add_argument(
        "--format", choices=["parquet", "json", "kafka"], default="parquet"
    )
    source.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    stream.add_argument(
        "--follow",
        action="store_true",
        help="run until interrupted, not just until caught up",
    )
    source.add_argument(
        "--flush-rows",
        type=int,
        default=Pace.flush_rows,
        help="broker records to wait for",
    )
    source.add_argument(
        "--flush-seconds",
        type=float,
        default=Pace.flush_seconds,
        help="longest wait for them",
    )
    stream.add_argument(
        "--journal", help="folder of the progress and error tables to record to"
    )
    stream.set_defaults(run=_stream)

    for subparser in (query, build, stream):
        subparser.add_argument(
            "--set",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "VALUE"),
            help="a parameter of the job",
        )

    compact = subparsers.add_parser(
        "compact", help="write the scattered partitions of stored tables anew"
    )
    compact.add_argument("tables", nargs="+", help="folders of tables")
    compact.add_argument(
        "--all",
        action="store_true",
        help="include the newest day or month, which may be open",
    )
    compact.set_defaults(run=_compact)

    expire = subparsers.add_parser("expire", help="take old rows out of stored tables")
    expire.add_argument("tables", nargs="+", help="folders of time-partitioned tables")
    expire.add_argument(
        "--hours",
        type=float,
        default=FACT_RETENTION / HOUR,
        help="how long rows are kept",
    )
    expire.set_defaults(run=_expire)
    return parser


def _list(_: argparse.Namespace) -> None:
    lines = [
        f"{command:8}{name:34}{inspect.getdoc(job).splitlines()[0]}"
        for command, jobs in (
            ("query", QUERIES),
            ("build", BUILDS),
            ("stream", STREAMS),
        )
        for name, job in sorted(jobs.items())
    ]
    print("\n".join(lines))


def _bind_settings(job: Callable, settings: Sequence[tuple[str, str]]) -> Callable:
    """Bind `--set` values to the job's parameters, parsing each according to its type annotation."""
    parsers = {
        name: SETTING_PARSERS[param_type]
        for name, parameter in inspect.signature(job).parameters.items()
        for param_type in get_args(parameter.annotation)[:1] or [parameter.annotation]
        if param_type in SETTING_PARSERS
        and parameter.annotation in (param_type, param_type | None)
    }
    if unknown := dict(settings).keys() - parsers.keys():
        raise SystemExit(
            f"{job.__name__} has no parameter {sorted(unknown)}; it takes {sorted(parsers)}"
        )
    return partial(job, **{name: parsers[name](value) for name, value in settings})


def _query(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    with scratch_space(spark):
        result = _bind_settings(QUERIES[arguments.name], arguments.set)(
            spark, arguments.data_dir
        )
        if arguments.output:
            result.write.parquet(arguments.output)
        else:
            result.show(truncate=40)


def _build(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    with scratch_space(spark):
        _bind_settings(BUILDS[arguments.name], arguments.set)(
            spark, arguments.data_dir, arguments.target
        )


def _compact(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    for table in (Table(spark, path) for path in arguments.tables):
        table.compact(
            table.partitions[:-1]
            if table.layout.time and not arguments.all
            else table.partitions
        )
        for folder in table.unused_folders():
            print("unused", folder)


def _expire(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    tables = {path: Table(spark, path) for path in arguments.tables}
    report = expire_tables(
        spark, tables, datetime.now(UTC), dict.fromkeys(tables, arguments.hours * HOUR)
    )
    report.groupBy("table_name").sum().show(len(tables), truncate=False)
    for table in tables.values():
        for folder in table.unused_folders():
            print("unused", folder)


def _stream(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    location, *extra_inputs = arguments.inputs
    source = Source(location, arguments.format, dict(arguments.option))
    journal = Journal(arguments.journal, arguments.name) if arguments.journal else None
    with _graceful_shutdown() as stop:
        opts = Pace(
            arguments.follow,
            arguments.flush_rows,
            arguments.flush_seconds,
            stop=stop,
            journal=journal,
        )
        job = _bind_settings(STREAMS[arguments.name], arguments.set)
        job(
            spark,
            opts.applied_to(source),
            *extra_inputs,
            arguments.target,
            arguments.checkpoint,
            opts,
        )


@contextmanager
def _graceful_shutdown() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so the pending flush can finish before exit."""
    stop = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)

"""Command-line interface to list, describe and run jobs, record feeds, and compact tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidemill.catalog import get_job_parameters, discover_jobs
from tidemill.schemas import RecordType
from tidemill.session import build_session
from tidemill.sinks.base import BatchSink
from tidemill.sinks.days import DailyAppendTable
from tidemill.sinks.external import ConsoleSink, KafkaSink, create_cassandra_sink
from tidemill.sinks.jdbc import JdbcTable
from tidemill.sources.base import Source
from tidemill.sources.feeds import FEEDS
from tidemill.sources.files import LineFileSource, ParquetSource
from tidemill.sources.network import KafkaSource, SocketSource
from tidemill.storage import Location
from tidemill.streaming.options import RunOptions
from tidemill.streaming.recorder import record_feed

_TIME_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}

_SOURCE_FORMATS = (
    "socket://HOST:PORT, kafka://SERVERS[/TOPIC], a .parquet path, or a folder"
)
_TARGET_FORMATS = (
    "console, kafka://SERVERS/TOPIC, cassandra://KEYSPACE/TABLE, or jdbc:URL#TABLE"
)


def parse_source(address: str, options: Mapping[str, str]) -> Source:
    if match := re.fullmatch(r"socket://(.+):(\d+)", address):
        return SocketSource(match[1], int(match[2]))
    if match := re.fullmatch(r"kafka://([^/]+)(?:/(.+))?", address):
        return KafkaSource(match[1], options, match[2])
    if address.rstrip("/").endswith(".parquet"):
        return ParquetSource(address, options)
    return LineFileSource(address, options)


def parse_target(
    spark: SparkSession, address: str, options: Mapping[str, str]
) -> BatchSink:
    """Create the sink for ``address``. JDBC credentials come from env vars to avoid exposure."""
    if address == "console":
        return ConsoleSink(spark)
    if match := re.fullmatch(r"kafka://(.+)/(.+)", address):
        return KafkaSink(spark, *match.groups(), options)
    if match := re.fullmatch(r"cassandra://(.+)/(.+)", address):
        return create_cassandra_sink(spark, *match.groups(), options)
    if match := re.fullmatch(r"(jdbc:.+)#(.+)", address):
        credentials = os.environ.get("TIDEMILL_DB_USER"), os.environ.get(
            "TIDEMILL_DB_PASSWORD"
        )
        return JdbcTable(spark, *match.groups(), *credentials, options)
    raise ValueError(f"a target is one of {_TARGET_FORMATS}")


def parse_duration(text: str) -> timedelta:
    match = re.fullmatch(rf"(\d+)({'|'.join(_TIME_UNITS)})", text)
    if not match:
        raise ValueError(f"{text!r} is not a duration like 500ms, 2s, 30m, 12h or 7d")
    return timedelta(**{_TIME_UNITS[match[2]]: int(match[1])})


# Parsers keyed by the type of a parameter's default value. All other types are parsed as JSON.
_PARAMETER_PARSERS = {
    str: str,
    type(None): str,
    date: date.fromisoformat,
    timedelta: parse_duration,
    RecordType: StructType.fromDDL,
}


def parse_parameters(
    job: Callable, overrides: Iterable[tuple[str, str]]
) -> dict[str, object]:
    defaults, values = get_job_parameters(job), {}
    for name, text in overrides:
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} takes {', '.join(defaults) or 'nothing'}, not {name}"
            )
        values[name] = _PARAMETER_PARSERS.get(type(defaults[name]), json.loads)(text)
    return values


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    kv_args = {"type": _assignment, "action": "append", "default": []}
    common_parser = argparse.ArgumentParser(add_help=False)
    add = common_parser.add_argument
    add("--data", default=".", help="folder that holds the feeds")
    add(
        "--source",
        **kv_args,
        metavar="FEED=ADDRESS",
        help=f"read a feed from {_SOURCE_FORMATS}",
    )
    add(
        "--source-option",
        **kv_args,
        metavar="KEY=VALUE",
        help="an option of those sources",
    )
    add("--work-dir", help="keep progress and results here, and continue from them")
    add(
        "--last-run",
        action="store_true",
        help="no more input will follow in this work folder",
    )
    add("--live", action="store_true", help="keep waiting for new input")
    add(
        "--interval",
        type=float,
        default=2.0,
        metavar="SECONDS",
        help="pace of a live run",
    )
    add("--time-limit", type=float, metavar="SECONDS", help="stop after this long")
    add(
        "--files-per-batch", type=int, metavar="N", help="most files in one micro-batch"
    )
    add(
        "--state-partitions",
        type=int,
        metavar="N",
        help="fixed at the job's first start",
    )
    add(
        "--state-on-heap",
        action="store_true",
        help="keep state in memory, not in RocksDB",
    )
    add("--conf", **kv_args, metavar="KEY=VALUE", help="a Spark setting")

    parser = argparse.ArgumentParser(
        "tidemill", description="Streaming jobs on PySpark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    describe = commands.add_parser(
        "describe", help="show a job's description and parameters"
    )
    describe.add_argument("job", choices=discover_jobs(), metavar="JOB")
    describe.set_defaults(command=_describe)

    run = commands.add_parser(
        "run", parents=[common_parser], help="start a job and wait for it"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument(
        "--set", **kv_args, metavar="NAME=VALUE", help="a parameter of the job"
    )
    run.add_argument("--target", help=f"send each micro-batch to {_TARGET_FORMATS}")
    run.add_argument(
        "--target-option", **kv_args, metavar="KEY=VALUE", help="an option for it"
    )
    run.add_argument(
        "--output", help="save the final result in this new Parquet folder"
    )
    run.set_defaults(command=_run)

    record = commands.add_parser(
        "record", parents=[common_parser], help="record a feed in --data"
    )
    record.add_argument("feed", choices=FEEDS)
    record.set_defaults(command=_record)

    compact = commands.add_parser(
        "compact", help="merge the small files of a table of days"
    )
    compact.add_argument("table", help="the table's folder")
    compact.add_argument("--day", default="purchase_day", help="its date column")
    compact.add_argument(
        "--file-mb", type=int, default=128, help="the size of file to aim for"
    )
    compact.add_argument(
        "--conf", **kv_args, metavar="KEY=VALUE", help="a Spark setting"
    )
    compact.set_defaults(command=_compact)
    return parser


def _options(
    arguments: argparse.Namespace, target: BatchSink | None = None
) -> RunOptions:
    source_options = dict(arguments.source_option)
    return RunOptions(
        work_dir=arguments.work_dir,
        sources={
            feed: parse_source(address, source_options)
            for feed, address in arguments.source
        },
        target=target,
        last_run=arguments.last_run,
        live=arguments.live,
        interval_seconds=arguments.interval,
        time_limit_seconds=arguments.time_limit,
        files_per_batch=arguments.files_per_batch,
        state_partitions=arguments.state_partitions,
        state_on_heap=arguments.state_on_heap,
    )


def _list(arguments: argparse.Namespace) -> None:
    summaries = (
        f"{name:35} {job.__doc__.splitlines()[0]}"
        for name, job in discover_jobs().items()
    )
    print("\n".join(summaries))


def _describe(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    print(inspect.getdoc(job))
    for name, default in get_job_parameters(job).items():
        print(f"  --set {name}=...  (default: {default})")


def _run(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.job, dict(arguments.conf))
    job = discover_jobs()[arguments.job]
    target_options = dict(arguments.target_option)
    target = (
        parse_target(spark, arguments.target, target_options)
        if arguments.target
        else None
    )
    parameters = parse_parameters(job, arguments.set)
    result_df = job(spark, arguments.data, _options(arguments, target), **parameters)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    elif target is None:
        result_df.printSchema()
        result_df.show()


def _record(arguments: argparse.Namespace) -> None:
    spark = build_session(f"record {arguments.feed}", dict(arguments.conf))
    record_feed(spark, FEEDS[arguments.feed], arguments.data, _options(arguments))


def _compact(arguments: argparse.Namespace) -> None:
    spark = build_session("compact", dict(arguments.conf))
    DailyAppendTable(Location(spark, arguments.table), arguments.day).compact(
        arguments.file_mb << 20
    )


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    arguments.command(arguments)

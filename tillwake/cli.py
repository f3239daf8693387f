"""Command-line interface for listing and running batch and streaming jobs."""

import argparse
import inspect
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillwake import catalog
from tillwake.plans.monitoring.storage import storage_stats
from tillwake.session import build_session
from tillwake.shop.tables import VERSIONED_TABLES
from tillwake.sources.change_log import stream_kafka, stream_messages
from tillwake.sources.warehouse import Table, Warehouse
from tillwake.streaming.jobs.compacting import compact

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def instant(text: str) -> datetime:
    """Parse ``now`` or an ISO-8601 timestamp, treated as UTC unless it has an offset."""
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``90s``, ``30m``, ``24h`` or ``7d``."""
    parts = re.fullmatch(r"(\d+)([smhd])", text)
    if not parts:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[parts[2]]: int(parts[1])})


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, value = text.split("=", 1)
    return key, value


_KEY_VALUE_ARG_OPTIONS = {
    "action": "append",
    "default": [],
    "type": setting,
    "metavar": "KEY=VALUE",
}
_TYPE_PARSERS = {
    int: int,
    date: date.fromisoformat,
    datetime: instant,
    timedelta: duration,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the command in ``argv``, which defaults to the process arguments.

    Each entry in ``jobs`` becomes a subcommand. If omitted, all shop commands are available.
    """
    arguments = vars(_build_parser(jobs).parse_args(argv))
    action = arguments.pop("action")
    spark = build_session(arguments.pop("master"), dict(arguments.pop("conf")))
    try:
        action(spark, **arguments)
    except (AnalysisException, OSError, ValueError) as error:
        raise SystemExit(f"tillwake: {error}") from error


def _build_parser(jobs: Mapping[str, Callable] | None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tillwake", description="Run a job on Spark.")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--conf", help="a Spark setting", **_KEY_VALUE_ARG_OPTIONS)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    if jobs is None:
        _add_stream_commands(subparsers.add_parser)
    for name, job in sorted((jobs or catalog.discover_jobs()).items()):
        summary = inspect.getdoc(job).splitlines()[0]
        _add_job_options(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def _add_stream_commands(add_parser: Callable[..., argparse.ArgumentParser]) -> None:
    follow_parser = add_parser("follow", help=_run_streaming_job.__doc__)
    follow_parser.add_argument(
        "job", choices=sorted(catalog.discover_streaming_jobs()), metavar="job"
    )
    source_group = follow_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data-dir", help="the folder whose change log to follow"
    )
    source_group.add_argument(
        "--kafka", help="the bootstrap servers to read from instead"
    )
    follow_parser.add_argument(
        "--kafka-option",
        help="an option of Spark's Kafka source",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    follow_parser.add_argument(
        "--out-dir", required=True, help="where the job keeps its tables"
    )
    follow_parser.add_argument(
        "--every", type=duration, default="5s", help="the time between batches"
    )
    follow_parser.set_defaults(action=_run_streaming_job)

    maintenance_commands = {
        "tables": _print_tables,
        "unused_folders": _print_unused_folders,
        "compact": _compact,
    }
    for name, action in maintenance_commands.items():
        subparser = add_parser(name, help=action.__doc__)
        subparser.add_argument("out_dir", help="the output folder of a job")
        subparser.set_defaults(action=action)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the common job arguments and an option for each keyword-only parameter of ``job``."""
    parser.add_argument(
        "data_dir", help="a folder of input tables, or the output of an ingest"
    )
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument(
        "--show", type=int, default=50, help="else print this many rows of it"
    )
    for parameter in inspect.signature(job, eval_str=True).parameters.values():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if parameter.annotation is bool:
            arg_options = {"action": argparse.BooleanOptionalAction}
        else:
            arg_options = {"type": _TYPE_PARSERS.get(parameter.annotation, str)}
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        parser.add_argument(
            flag, default=default, help=_format_option_help(default), **arg_options
        )
    parser.set_defaults(action=_run_batch_job, job=job)


def _format_option_help(default: object) -> str | None:
    match default:
        case None | str():
            return None
        case timedelta():
            return f"a number of s, m, h or d (default: {default // timedelta(minutes=1)}m)"
        case datetime():
            return f"a UTC time, or 'now' (default: {default.isoformat()})"
        case _:
            return f"(default: {default})"


def _run_batch_job(
    spark: SparkSession,
    job: Callable,
    data_dir: str,
    save: str | None,
    show: int,
    **options,
) -> None:
    result_df = job(spark, data_dir, **options)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(show, truncate=80)


def _run_streaming_job(
    spark: SparkSession,
    job: str,
    data_dir: str | None,
    kafka: str | None,
    kafka_option: list[tuple[str, str]],
    out_dir: str,
    every: timedelta,
) -> None:
    """Keep a streaming job running until it is interrupted."""
    streaming_job = catalog.discover_streaming_jobs()[job]
    if kafka:
        messages = stream_kafka(
            spark, kafka, streaming_job.sources, **dict(kafka_option)
        )
    else:
        messages = stream_messages(spark, data_dir, streaming_job.sources)
    streaming_job.start(messages, out_dir, every).awaitTermination()


def _print_tables(spark: SparkSession, out_dir: str) -> None:
    """Show the rows, partitions, files and size of each table in an output folder."""
    warehouse = _open_committed_warehouse(spark, out_dir)
    tables = [Table(name) for name in warehouse.contents]
    storage_stats(warehouse, tables).show(len(tables), truncate=False)


def _print_unused_folders(spark: SparkSession, out_dir: str) -> None:
    """List the data folders that no table uses any more, for a retention job to remove."""
    for folder in Warehouse.open(spark, out_dir).unlisted_folders():
        print(folder)


def _compact(spark: SparkSession, out_dir: str) -> None:
    """Compact the versioned tables of an ingest that is stopped or idle."""
    compact(_open_committed_warehouse(spark, out_dir), VERSIONED_TABLES)


def _open_committed_warehouse(spark: SparkSession, out_dir: str) -> Warehouse:
    warehouse = Warehouse.open(spark, out_dir)
    if not warehouse.contents:
        raise SystemExit(f"No tables have been committed in {out_dir}.")
    return warehouse

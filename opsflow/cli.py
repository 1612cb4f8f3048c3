"""Command-line interface. Options are generated from the signature of each job or query."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from opsflow.jobs.comments import export_comments
from opsflow.jobs.logins import archive_logs, merge_logs, report_logins
from opsflow.jobs.rooms import (
    derive_commands,
    plan_rooms,
    power_off_rooms,
    reconcile_rooms,
    report_switching,
)
from opsflow.jobs.timetables import (
    convert_timetables,
    date_timetables,
    export_timetables,
    normalize_timetables,
    quarantine_timetables,
)
from opsflow.plans import comments, logins, rooms, timetables
from opsflow.session import build_session
from opsflow.sources.tables import stream_parquet
from opsflow.streaming.comments import CommentExport, LatestComments, ThreadExport
from opsflow.streaming.files import gather_files
from opsflow.streaming.logins import DailyLoginCounts, HourlyLogins, LogIngest
from opsflow.streaming.rooms import (
    CurrentBookings,
    DeviceStates,
    RoomAlerts,
    RoomOperations,
    RoomPlan,
)
from opsflow.streaming.runner import (
    MultiSourceJob,
    start_stream,
    start_file_stream,
    stream_tables,
)
from opsflow.streaming.timetables import CurrentTimetables

JOBS = {
    "merge-logs": merge_logs,
    "report-logins": report_logins,
    "archive-logs": archive_logs,
    "gather-files": gather_files,
    "convert-timetables": convert_timetables,
    "quarantine-timetables": quarantine_timetables,
    "normalize-timetables": normalize_timetables,
    "date-timetables": date_timetables,
    "export-timetables": export_timetables,
    "export-comments": export_comments,
    "plan-rooms": plan_rooms,
    "reconcile-rooms": reconcile_rooms,
    "report-switching": report_switching,
    "power-off-rooms": power_off_rooms,
    "derive-commands": derive_commands,
}
STREAMS = {
    "log-ingest": LogIngest,
    "daily-login-counts": DailyLoginCounts,
    "hourly-logins": HourlyLogins,
    "current-timetables": CurrentTimetables,
    "comment-export": CommentExport,
    "thread-export": ThreadExport,
    "latest-comments": LatestComments,
    "current-bookings": CurrentBookings,
    "room-plan": RoomPlan,
    "room-alerts": RoomAlerts,
    "room-operations": RoomOperations,
    "device-states": DeviceStates,
}
QUERIES = {
    name: query
    for module in (logins, timetables, comments, rooms)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
ARGPARSE_OPTIONS_BY_TYPE = {
    date: {"type": date.fromisoformat},
    Sequence: {"nargs": "+"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}


def _add_command(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    """Add a subcommand with one option per parameter of `target`, except the Spark session."""
    docstring = inspect.getdoc(target)
    command = subparsers.add_parser(
        name, help=docstring.splitlines()[0], description=docstring
    )
    command.set_defaults(target=target)
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        annotation = parameter.annotation
        arg_type = (
            get_args(annotation)[0] if isinstance(annotation, UnionType) else annotation
        )
        kwargs = ARGPARSE_OPTIONS_BY_TYPE.get(
            get_origin(arg_type) or arg_type, {"type": arg_type}
        )
        if arg_type is bool:
            command.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            command.add_argument(flag, required=True, **kwargs)
        else:
            default = parameter.default
            command.add_argument(
                flag, default=default, help=f"default: {default}", **kwargs
            )
    return command


def _run_job(spark: SparkSession, target: Callable, **options) -> None:
    print(
        f"{target(spark, **options).count()} rows; outputs are in {options['output']}"
    )


def _run_stream(
    spark: SparkSession,
    target: Callable,
    inbox: str,
    every: str | None,
    files_per_batch: int | None,
    plain_files: bool = False,
    **options,
) -> None:
    job = target(spark, **options)
    if plain_files:
        query = start_file_stream(job, {job.source: inbox}, every)
    elif isinstance(job, MultiSourceJob):
        input_dirs = {table: f"{inbox}/{table}" for table in job.sources}
        query = start_stream(
            job, stream_tables(spark, input_dirs, files_per_batch), every
        )
    else:
        query = start_stream(
            job, stream_parquet(spark, inbox, job.source, files_per_batch), every
        )
    query.awaitTermination()
    print(f"caught up; outputs are in {job.output}")


def _run_query(
    spark: SparkSession, target: Callable, save_as: str | None, **options
) -> None:
    result = target(spark, **options)
    if save_as:
        result.write.parquet(save_as)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="opsflow")
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not name it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="KIND")

    def add_command_group(name: str, summary: str, handler: Callable):
        group_parser = subparsers.add_parser(name, help=summary)
        group_parser.set_defaults(run=handler)
        return group_parser.add_subparsers(required=True, metavar="NAME")

    jobs = add_command_group("job", "run a batch job", _run_job)
    for name, job in JOBS.items():
        _add_command(jobs, name, job)

    streams = add_command_group(
        "stream", "keep tables current as files arrive", _run_stream
    )
    for name, job in STREAMS.items():
        command = _add_command(streams, name, job)
        is_multi_source = issubclass(job, MultiSourceJob)
        inputs = (
            f"a folder each for {', '.join(job.sources)}"
            if is_multi_source
            else job.source
        )
        command.add_argument(
            "--inbox", required=True, help=f"where input arrives: {inputs}"
        )
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
        read_mode = command.add_mutually_exclusive_group()
        read_mode.add_argument(
            "--files-per-batch", type=int, help="the most Parquet files to take"
        )
        if inputs.endswith("_files"):
            read_mode.add_argument(
                "--plain-files",
                action="store_true",
                help="Office files arrive, not Parquet",
            )

    queries = add_command_group(
        "query", "run a named query on a folder of tables", _run_query
    )
    for name, query in QUERIES.items():
        command = _add_command(queries, name, query)
        command.add_argument(
            "--save-as", help="a new Parquet folder; without it, show a preview"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    master = options.pop("master")
    handler(build_session(master), **options)

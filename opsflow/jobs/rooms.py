"""The daily room jobs. They write commands and alerts as tables, and send nothing.

Every table is partitioned by `day`. A run replaces the days that it covers and leaves the others.
`schedule_files` is a folder of workbooks or a table of files.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.functions.times import days_between
from opsflow.operators import devices, rooms, schedules
from opsflow.operators.bookings import LOCATION_KEYWORD, booked_rooms, extract_rooms
from opsflow.scratch import materialize
from opsflow.sinks.tables import get_partition_values, overwrite_day_partitions
from opsflow.sources.folders import read_files
from opsflow.sources.tables import read_parquet


def _in_date_range(first_day: date | None, last_day: date | None) -> Column:
    """Whether `day` lies in a range that may be open at either end."""
    day, always = F.col("day"), F.lit(True)
    return (day >= first_day if first_day else always) & (
        day <= last_day if last_day else always
    )


def _read_schedules(
    files: DataFrame, first_day: date, last_day: date, *sources: str
) -> DataFrame:
    return materialize(
        schedules.read_daily_schedules(files, first_day, last_day, sources)
    )


def plan_rooms(
    spark: SparkSession,
    schedule_files: str,
    room_registry: str,
    output: str,
    first_day: date,
    last_day: date,
    input_format: str | None = None,
) -> DataFrame:
    """Plan each day's device commands from the ledger: booked rooms on, then all rooms off.

    Writes `commands`, `room_sets` with the automatic and manual rooms, and `unavailable_ledgers`.
    A day without a readable ledger gets its off commands only.
    """
    registry = read_parquet(spark, room_registry, "room_registry")
    files = read_files(spark, schedule_files, "schedule_files", input_format)
    ledgers = _read_schedules(files, first_day, last_day, "ledger")
    site_days = schedules.planned_days(ledgers)
    booked = extract_rooms(schedules.explode_locations(ledgers))
    available = rooms.get_available_rooms(booked, site_days, registry)
    return overwrite_day_partitions(
        output,
        days_between(first_day, last_day),
        commands=rooms.commands(available, site_days, registry),
        room_sets=rooms.room_sets(available, site_days).filter("source = 'ledger'"),
        unavailable_ledgers=schedules.unavailable_sources(ledgers),
    )["commands"]


def reconcile_rooms(
    spark: SparkSession,
    schedule_files: str,
    room_registry: str,
    output: str,
    first_day: date,
    last_day: date,
    keyword: str = LOCATION_KEYWORD,
    input_format: str | None = None,
) -> DataFrame:
    """Compare each day's published schedule with the ledger, and raise an alert if they differ.

    Writes `reconciliation`, `alerts` and `unavailable_sources`.
    """
    registry = read_parquet(spark, room_registry, "room_registry")
    files = read_files(spark, schedule_files, "schedule_files", input_format)
    both = _read_schedules(files, first_day, last_day, *schedules.SOURCES)
    site_days = schedules.planned_days(both)
    booked = extract_rooms(schedules.explode_locations(both), keyword)
    available = rooms.get_available_rooms(booked, site_days, registry)
    compared = materialize(rooms.reconcile_schedules(available, site_days))
    reconciliation = overwrite_day_partitions(
        output,
        days_between(first_day, last_day),
        reconciliation=compared,
        alerts=rooms.alerts(compared),
        unavailable_sources=schedules.unavailable_sources(both),
    )["reconciliation"]
    return rooms.with_alert_text(reconciliation).drop("only_published", "only_ledger")


def report_switching(
    spark: SparkSession,
    schedule_files: str,
    room_registry: str,
    command_acks: str,
    output: str,
    first_day: date,
    last_day: date,
    input_format: str | None = None,
) -> DataFrame:
    """Plan from the ledger with room numbers matched as text, and report on each booked room.

    Writes `switch_commands`, `switch_report` and `unavailable_ledgers`.
    """
    registry = read_parquet(spark, room_registry, "room_registry")
    acks = read_parquet(spark, command_acks, "command_acks").filter(
        _in_date_range(first_day, last_day)
    )
    files = read_files(spark, schedule_files, "schedule_files", input_format)
    ledgers = _read_schedules(files, first_day, last_day, "ledger")
    matched = rooms.match_rooms_as_text(schedules.explode_locations(ledgers), registry)
    return overwrite_day_partitions(
        output,
        days_between(first_day, last_day),
        switch_report=devices.build_switch_report(matched, acks),
        switch_commands=rooms.commands(
            matched, schedules.planned_days(ledgers), registry
        ),
        unavailable_ledgers=schedules.unavailable_sources(ledgers),
    )["switch_report"]


def power_off_rooms(
    spark: SparkSession,
    site_days: str,
    room_registry: str,
    command_acks: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write the evening's off command for every registered room, with the device's response.

    Needs no schedule. Writes `power_off`, for all planned days unless a range is given.
    """
    in_range = _in_date_range(first_day, last_day)
    planned = read_parquet(spark, site_days, "site_days").filter(in_range)
    acks = read_parquet(spark, command_acks, "command_acks").filter(in_range)
    registry = read_parquet(spark, room_registry, "room_registry")
    outcomes = devices.power_off_outcomes(planned, registry, acks)
    return overwrite_day_partitions(
        output, get_partition_values(planned, "day"), power_off=outcomes
    )["power_off"]


def derive_commands(
    spark: SparkSession,
    bookings: str,
    site_days: str,
    room_registry: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Derive the device commands from the table of bookings instead of the ledger workbooks.

    Writes `commands`, for all planned days unless a range is given.
    """
    in_range = _in_date_range(first_day, last_day)
    planned = read_parquet(spark, site_days, "site_days").filter(in_range)
    booked = booked_rooms(read_parquet(spark, bookings, "bookings").filter(in_range))
    registry = read_parquet(spark, room_registry, "room_registry")
    commands = rooms.commands(
        rooms.get_available_rooms(booked, planned, registry), planned, registry
    )
    return overwrite_day_partitions(
        output, get_partition_values(planned, "day"), commands=commands
    )["commands"]

"""Queries on schedules, bookings, device commands and their acknowledgements (acks)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opsflow.jobs import rooms as jobs
from opsflow.models.rooms import forecast_bookings, forecast_failures
from opsflow.operators import bookings, devices, rooms
from opsflow.operators.overview import build_daily_overview
from opsflow.operators.schedules import read_daily_schedules
from opsflow.plans.periods import (
    ACKS_COMPLETE_BY,
    FORECAST_START,
    PLANNING_END,
    PLANNING_START,
)
from opsflow.scratch import new_scratch_path
from opsflow.sources.tables import read_table, read_tables, get_table_paths
from opsflow.streaming.rooms import (
    CurrentBookings,
    DeviceStates,
    RoomAlerts,
    RoomOperations,
    RoomPlan,
)
from opsflow.streaming.runner import load_in_batches, replay, replay_tables

PLANNING_TABLES = ("site_days", "room_registry")
DEVICE_TABLES = (*PLANNING_TABLES, "command_acks")


def _load_booking_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the available rooms from the booking history, the planned days and the registry."""
    site_days, registry = read_tables(spark, data_dir, *PLANNING_TABLES)
    available_rooms = rooms.get_available_rooms(
        booked_rooms(spark, data_dir), site_days, registry
    )
    return available_rooms, site_days, registry


def room_plan_job(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PLANNING_START,
    last_day: date = PLANNING_END,
) -> DataFrame:
    """Generate and store the planning week's device commands from the ledger workbooks."""
    input_paths = get_table_paths(data_dir, "schedule_files", "room_registry")
    output_dir = new_scratch_path(spark, "room_plan_job")
    return jobs.plan_rooms(spark, *input_paths, output_dir, first_day, last_day)


def room_reconcile_job(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PLANNING_START,
    last_day: date = PLANNING_END,
) -> DataFrame:
    """Reconcile the published and ledger workbooks per day, with an alert for each mismatch."""
    input_paths = get_table_paths(data_dir, "schedule_files", "room_registry")
    output_dir = new_scratch_path(spark, "room_reconcile_job")
    return jobs.reconcile_rooms(spark, *input_paths, output_dir, first_day, last_day)


def room_switch_report_job(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PLANNING_START,
    last_day: date = PLANNING_END,
) -> DataFrame:
    """Report the switching outcome of each ledger room, matching room numbers as strings."""
    input_paths = get_table_paths(
        data_dir, "schedule_files", "room_registry", "command_acks"
    )
    output_dir = new_scratch_path(spark, "room_switch_report_job")
    return jobs.report_switching(spark, *input_paths, output_dir, first_day, last_day)


def room_power_off_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the evening power-off command and its response per registered room and planned day."""
    output_dir = new_scratch_path(spark, "room_power_off_job")
    return jobs.power_off_rooms(
        spark, *get_table_paths(data_dir, *DEVICE_TABLES), output_dir
    )


def schedule_locations(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PLANNING_START,
    last_day: date = PLANNING_END,
) -> DataFrame:
    """Return the locations listed in each day's published workbook and ledger sheet."""
    files = read_table(spark, data_dir, "schedule_files")
    return read_daily_schedules(files, first_day, last_day).drop("detail")


def booked_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct booked rooms per source, site and day, after applying corrections."""
    return bookings.booked_rooms(read_table(spark, data_dir, "bookings"))


def room_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's sets of automatically and manually switched rooms."""
    available_rooms, site_days, _ = _load_booking_history(spark, data_dir)
    return rooms.room_sets(available_rooms, site_days)


def room_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive and store the on and off commands for every planned day in the booking history."""
    input_paths = get_table_paths(data_dir, "bookings", *PLANNING_TABLES)
    return jobs.derive_commands(
        spark, *input_paths, new_scratch_path(spark, "room_commands")
    )


def command_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each planned command as confirmed, failed or unacknowledged."""
    commands = rooms.commands(*_load_booking_history(spark, data_dir)).select(
        *devices.COMMAND_KEYS
    )
    return devices.get_command_outcomes(
        commands, read_table(spark, data_dir, "command_acks")
    )


def room_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the automatic rooms of both schedules for each past day and list differences."""
    available_rooms, site_days, _ = _load_booking_history(spark, data_dir)
    return rooms.reconcile_schedules(available_rooms, site_days)


def room_registry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find room registry entries that conflict with each other or with device acks."""
    return devices.find_registry_conflicts(
        *read_tables(spark, data_dir, "room_registry", "command_acks")
    )


def room_location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each location string with its parsed room, to help find incorrect parses."""
    return bookings.audit_locations(
        bookings.get_latest_bookings(read_table(spark, data_dir, "bookings"))
    )


def room_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each room is booked, to find idle devices and busy rooms without one."""
    site_days, registry = read_tables(spark, data_dir, *PLANNING_TABLES)
    return rooms.compute_utilisation(booked_rooms(spark, data_dir), site_days, registry)


def room_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms the morning run missed or needlessly switched on due to later ledger changes."""
    return rooms.find_late_changes(
        *read_tables(spark, data_dir, "bookings", *PLANNING_TABLES)
    )


def room_powered_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's actual powered-on intervals, flagging those that run overnight."""
    return devices.get_powered_intervals(read_table(spark, data_dir, "command_acks"))


def room_wasted_power(
    spark: SparkSession, data_dir: str, as_of: date = ACKS_COMPLETE_BY
) -> DataFrame:
    """Compute total, unbooked and night-time equipment runtime per room and day."""
    intervals = room_powered_spans(spark, data_dir)
    site_days = read_table(spark, data_dir, "site_days")
    return devices.compute_wasted_power(
        intervals, booked_rooms(spark, data_dir), site_days, as_of
    )


def room_unplanned_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rooms switched on a planned day without a command, i.e. manually or by mistake."""
    available_rooms, site_days, registry = _load_booking_history(spark, data_dir)
    commands = rooms.commands(available_rooms, site_days, registry)
    acks = read_table(spark, data_dir, "command_acks")
    return devices.find_unplanned_switches(commands, site_days, acks)


def device_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that failed to confirm power-off on several consecutive days."""
    outcomes = devices.power_off_outcomes(*read_tables(spark, data_dir, *DEVICE_TABLES))
    return devices.find_failure_streaks(outcomes)


def ack_delay_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of command confirmation latency per site."""
    return devices.estimate_delay_quantiles(read_table(spark, data_dir, "command_acks"))


def site_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize logins, rooms, schedule agreement and device failures per site and day."""
    available_rooms, site_days, registry = _load_booking_history(spark, data_dir)
    log, acks = read_tables(spark, data_dir, "login_log", "command_acks")
    return build_daily_overview(available_rooms, site_days, registry, log, acks)


def booking_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bookings in batches and return the current stored schedule rows."""
    job = CurrentBookings(spark, new_scratch_path(spark, "booking_upsert"))
    return load_in_batches(job, read_table(spark, data_dir, job.source))


def stream_room_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bookings and their corrections and return the stored device commands."""
    output_dir = new_scratch_path(spark, "stream_room_plan")
    job = RoomPlan(spark, output_dir, *get_table_paths(data_dir, *PLANNING_TABLES))
    return replay(job, read_table(spark, data_dir, job.source))


def stream_room_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bookings and their corrections and return the alerts that remain open."""
    output_dir = new_scratch_path(spark, "stream_room_alerts")
    job = RoomAlerts(spark, output_dir, *get_table_paths(data_dir, *PLANNING_TABLES))
    return replay(job, read_table(spark, data_dir, job.source))


def stream_room_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream days, rooms, bookings and acks and return the stored commands and outcomes."""
    job = RoomOperations(spark, new_scratch_path(spark, "stream_room_operations"))
    return replay_tables(job, *read_tables(spark, data_dir, *job.sources))


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the acks and return the stored state of each room's device."""
    job = DeviceStates(spark, new_scratch_path(spark, "stream_device_state"))
    return replay(job, read_table(spark, data_dir, job.source))


def room_booking_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Predict each automatic room's booking probability, as a fallback for an unreadable ledger."""
    site_days, registry = read_tables(spark, data_dir, *PLANNING_TABLES)
    return forecast_bookings(
        booked_rooms(spark, data_dir), site_days, registry, first_day
    )


def device_failure_risk(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Predict each device's risk of failing the evening power-off, so staff can check the room."""
    return forecast_failures(*read_tables(spark, data_dir, *DEVICE_TABLES), first_day)

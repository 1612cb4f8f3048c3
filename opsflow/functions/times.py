"""Arithmetic on dates and timestamps without a time zone (TIMESTAMP_NTZ).

Spark's `date_trunc`, `date_format` and `timestampdiff` convert through the session time zone,
which shifts wall-clock times that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Bounds of the years 1 to 9999, in Unix epoch seconds.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799


def days_between(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"The last day, {end}, is before the first, {start}.")
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def get_trailing_window(run_date: date, n_days: int) -> tuple[date, date]:
    """Return the start and end dates of the `n_days` before `run_date`, excluding `run_date`."""
    if n_days < 1:
        raise ValueError(f"A window needs at least one day, not {n_days}.")
    return run_date - timedelta(n_days), run_date - timedelta(1)


def explode_date_range(start: date, end: date) -> Column:
    """Generate one row per date from `start` to `end`, inclusive."""
    return F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))


def explode_run_dates(day: Column | str, n_days: int) -> Column:
    """Generate one row per run date whose trailing window contains `day`."""
    return F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, n_days)))


def at_hour(day: Column, hour: Column | int) -> Column:
    """Return the timestamp at the start of `hour` on `day`."""
    return F.timestamp_add("HOUR", F.lit(hour), day.cast("timestamp_ntz"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return at_hour(timestamp.cast("date"), F.hour(timestamp))


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from `start` to `end`."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, truncating the fraction."""
    return F.call_function("div", micros, F.lit(MICROS_PER_SECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return the wall-clock microseconds since the Unix epoch."""
    return micros_between(F.expr(EPOCH), timestamp)


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the minutes since midnight, from 0 to 1439."""
    return (F.hour(timestamp) * 60 + F.minute(timestamp)).cast("bigint")


def format_epoch(seconds: Column, time_zone: str = "UTC") -> Column:
    """Format epoch seconds as `yyyy-MM-dd HH:mm:ss` in `time_zone`; null outside years 1-9999."""
    utc = F.timestamp_add("SECOND", seconds, F.expr(EPOCH))
    local = (
        utc
        if time_zone == "UTC"
        else F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc)
    )
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), local.cast("string"))

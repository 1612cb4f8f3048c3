"""Schedule workbook ingestion: one published file per day, and a ledger with one sheet per day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import days_between, explode_date_range
from opsflow.operators.relational import latest
from opsflow.sources.office import NULL_VALUES, read_sheets, repartition_small_scan

SOURCES = ("published", "ledger")
PUBLISHED_SHEET = "Sheet1"
LOCATION_COLUMN_INDEX = 6
MAX_BROADCAST_PATHS = 100_000

# `file_day` is the day that a published file covers, or the first planned day for a ledger.
WORKBOOK_KEYS = ["site_id", "source", "file_day"]


def _read_latest_workbooks(
    files: DataFrame, first_day: date, last_day: date, sheets: Column
) -> DataFrame:
    """Read the location column from `sheets` in the latest file for each workbook key.

    File contents are never shuffled by a join. A broadcast anti join skips a bounded number of
    superseded files before decoding. Any others are dropped afterwards, once they have been
    reduced to a single column.
    """
    file_day = F.when(F.expr("source = 'ledger'"), F.lit(first_day)).otherwise(
        F.col("day")
    )
    candidates = files.filter(file_day.between(first_day, last_day)).withColumn(
        "file_day", file_day
    )
    latest_files = latest(
        candidates.select(*WORKBOOK_KEYS, "modified_at", "path"),
        WORKBOOK_KEYS,
        ["modified_at", "path"],
    )
    superseded_paths = (
        candidates.select("path")
        .join(latest_files, "path", "left_anti")
        .limit(MAX_BROADCAST_PATHS)
    )
    files_to_read = repartition_small_scan(candidates).join(
        F.broadcast(superseded_paths), "path", "left_anti"
    )
    chunks = read_sheets(
        files_to_read.select(*WORKBOOK_KEYS, "path", "content"),
        sheets,
        [LOCATION_COLUMN_INDEX],
    )
    return chunks.join(latest_files, "path", "left_semi")


def read_daily_schedules(
    files: DataFrame, first_day: date, last_day: date, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Read the `locations` for each site, day and source, with a `status` and any error `detail`.

    Only the latest file is used, even if it is unreadable, because it supersedes older ones.
    Each location array comes from one sheet, so its size is bounded by the format's row limit.
    """
    ledger_sheets = sorted(
        {f"{day:%m.%d}" for day in days_between(first_day, last_day)}
    )
    is_ledger = F.expr("source = 'ledger'")
    sheets = F.when(is_ledger, F.lit(ledger_sheets)).otherwise(F.lit([PUBLISHED_SHEET]))
    locations = F.filter(
        F.flatten("rows"), lambda location: ~location.isin(*NULL_VALUES)
    )
    status_sql = f"""CASE WHEN fault = 'no_sheet' THEN fault
                      WHEN fault IS NOT NULL THEN 'unreadable'
                      WHEN size(header) <= {LOCATION_COLUMN_INDEX} THEN 'too_narrow'
                      ELSE 'ok' END"""
    parsed_sheets = (
        _read_latest_workbooks(
            files.filter(F.col("source").isin(*sources)), first_day, last_day, sheets
        )
        .withColumns({"status": F.expr(status_sql), "locations": locations})
        .groupBy(*WORKBOOK_KEYS, "sheet", "status", "detail")
        .agg(
            F.expr("sort_array(collect_list(struct(rows_before, locations))) AS chunks")
        )
    )
    ledger_sheet = F.expr("format_string('%02d.%02d', month(day), day(day))")
    expected_sheets = (
        files.select("site_id")
        .distinct()
        .withColumn("day", explode_date_range(first_day, last_day))
        .withColumn("source", F.explode(F.lit(list(sources))))
        .withColumns(
            {
                "file_day": F.when(is_ledger, F.lit(first_day)).otherwise(F.col("day")),
                "sheet": F.when(is_ledger, ledger_sheet).otherwise(PUBLISHED_SHEET),
            }
        )
    )
    return expected_sheets.join(
        parsed_sheets, [*WORKBOOK_KEYS, "sheet"], "left"
    ).selectExpr(
        "site_id",
        "day",
        "source",
        "coalesce(status, 'no_file') AS status",
        "detail",
        "coalesce(flatten(chunks.locations), array()) AS locations",
    )


def explode_locations(schedules: DataFrame) -> DataFrame:
    """Explode the output of `read_daily_schedules` into one row per booked location."""
    return schedules.selectExpr(
        "site_id", "day", "source", "explode(locations) AS location"
    )


def planned_days(schedules: DataFrame) -> DataFrame:
    """Aggregate `read_daily_schedules` output to the `site_days` schema, flagging readable sources."""
    return schedules.groupBy("site_id", "day").agg(
        F.expr("bool_or(source = 'published' AND status = 'ok') AS published_ok"),
        F.expr("bool_or(source = 'ledger' AND status = 'ok') AS ledger_ok"),
    )


def unavailable_sources(schedules: DataFrame) -> DataFrame:
    """Return the sources that `read_daily_schedules` could not read, with the reason."""
    return schedules.filter("status != 'ok'").drop("locations")

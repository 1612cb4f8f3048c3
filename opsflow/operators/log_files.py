"""Validation and schema alignment for daily log workbooks."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.times import explode_date_range, get_trailing_window
from opsflow.operators.ordering import NearestNonNull, prefix_scan
from opsflow.operators.relational import skew_join
from opsflow.scratch import materialize
from opsflow.sources.office import (
    read_sheets,
    explode_sheet_rows,
    get_sheet_summaries,
    repartition_small_scan,
)

WINDOW_DAYS = 10
STATUSES = ("loaded", "empty", "corrupt", "error", "skipped")
DAILY_FILE_PATTERN = r"(?:\A|/)syslog_([0-9]{4}-[0-9]{2}-[0-9]{2})\.xlsx\z"

# Make header names unique. Blank headers are named by position. Duplicates are resolved left to
# right, blanks last, by appending the first suffix (.1, .2, ...) that gives an unused name.
UNIQUE_HEADERS_SQL = """sort_array(aggregate(
    sort_array(transform(header, (name, position) -> named_struct(
        'is_blank', name IS NULL, 'position', position,
        'name', coalesce(name, 'Unnamed: ' || position)))),
    CAST(array() AS array<struct<position: int, name: string>>),
    (named, next) -> array_append(named, named_struct('position', next.position, 'name', IF(
        array_contains(named.name, next.name),
        array_except(
            transform(header, (other, n) -> next.name || '.' || (n + 1)), header || named.name)[0],
        next.name))))).name"""


def log_date(path: Column | str = "path") -> Column:
    """The day in a name such as `syslog_2025-05-01.xlsx`; null for any other name."""
    return F.regexp_extract(path, DAILY_FILE_PATTERN, 1).try_cast("date")


def in_window(run_date: date, n_days: int = WINDOW_DAYS) -> Column:
    """Return whether a file is a daily log dated within the `n_days` before `run_date`."""
    return F.coalesce(
        log_date().between(*get_trailing_window(run_date, n_days)), F.lit(False)
    )


class LogFiles:
    """Reader for the first sheet of landed log files. Opens only `.xlsx` files matching `wanted`.

    Set `checkpoint` when using multiple outputs, so that each file is decoded once. Disable
    `with_rows` when only statuses and headers are needed, to read one record per file.
    """

    def __init__(
        self,
        files: DataFrame,
        wanted: Column | bool = True,
        checkpoint: bool = False,
        with_rows: bool = True,
    ):
        should_read = F.col("path").endswith(".xlsx") & F.lit(wanted)
        files_to_read = repartition_small_scan(
            files.filter(should_read).drop("modified_at")
        )
        chunks = read_sheets(files_to_read, positions=None if with_rows else [])
        self._chunks = materialize(chunks) if checkpoint else chunks
        self._skipped = files.filter(~should_read).drop("content", "modified_at")

    def statuses(self) -> DataFrame:
        """Return each file's status (one of `STATUSES`), data row count and error detail."""
        read_statuses = get_sheet_summaries(self._chunks).selectExpr(
            *self._skipped.columns,
            "coalesce(fault, IF(n_rows > 0, 'loaded', 'empty')) AS status",
            "n_rows",
            "detail",
        )
        skipped_statuses = self._skipped.selectExpr(
            "*",
            "'skipped' AS status",
            "0L AS n_rows",
            "IF(path LIKE '%.xlsx', 'not a daily log of this run', 'not named .xlsx') AS detail",
        )
        return read_statuses.unionByName(skipped_statuses)

    def headers(self) -> DataFrame:
        """Return the header of every loaded file."""
        return (
            get_sheet_summaries(self._chunks)
            .filter("n_rows > 0")
            .select("path", "site_id", "header")
        )

    def rows(self) -> DataFrame:
        """Return the data rows of every loaded file, each with its source file's header."""
        return explode_sheet_rows(self._chunks).select(
            "path", "row_no", "site_id", "header", "cells"
        )

    def merged(self) -> DataFrame:
        """Return each site's rows aligned by column name, filling missing columns with null.

        A site's columns are ordered by first appearance, with its files sorted by path.
        Positions are looked up once per chunk of rows, and rows are exploded after the join.
        """
        unique_headers = F.expr(UNIQUE_HEADERS_SQL)
        site_columns = (
            self.headers()
            .select(
                "site_id",
                "path",
                F.posexplode(unique_headers).alias("position", "name"),
            )
            .groupBy("site_id", "name")
            .agg(F.min(F.struct("path", "position", "name")).alias("first_seen"))
            .groupBy("site_id")
            .agg(
                F.sort_array(F.collect_list("first_seen"))["name"].alias("column_names")
            )
        )
        loaded = self._chunks.filter("n_rows > 0").withColumn("header", unique_headers)
        positions = F.expr(
            "transform(column_names, name -> int(array_position(header, name)) - 1)"
        )
        aligned = skew_join(loaded, site_columns, ["site_id"]).withColumns(
            {"positions": positions, "log_date": log_date()}
        )
        return explode_sheet_rows(aligned).selectExpr(
            "path",
            "row_no",
            "site_id",
            "log_date",
            "column_names",
            "transform(positions, position -> get(cells, position)) AS cells",
        )


def audit_window(
    files: DataFrame, run_date: date, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Flag whether the log must be refetched for each site and day in the window.

    A refetch is needed if the file is missing, unreadable or byte-identical to an earlier day's
    file, as happens when an export fails and the previous one is downloaded instead.
    """
    hashed_files = files.withColumn("digest", F.sha2("content", 256))
    daily_files = (
        LogFiles(hashed_files.filter(in_window(run_date, n_days)), with_rows=False)
        .statuses()
        .groupBy("site_id", log_date().alias("log_date"))
        .agg(F.min(F.struct("path", "status", "n_rows", "digest")).alias("file"))
        .select("site_id", "log_date", "file.*")
        .withColumn(
            "first_day", F.min("log_date").over(Window.partitionBy("site_id", "digest"))
        )
    )
    sites = files.select("site_id").distinct()
    expected_days = sites.withColumn(
        "log_date", explode_date_range(*get_trailing_window(run_date, n_days))
    )
    audit = expected_days.join(daily_files, ["site_id", "log_date"], "left").selectExpr(
        "site_id",
        "log_date",
        "path",
        "coalesce(status, 'absent') AS status",
        "coalesce(n_rows, 0) AS n_rows",
        "IF(status = 'loaded' AND first_day < log_date, first_day, NULL) AS stale_of",
    )
    needs_refetch = F.expr(
        "status IN ('absent', 'corrupt', 'error') OR stale_of IS NOT NULL"
    )
    return audit.withColumn("refetch", needs_refetch)


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Find files whose header differs from the site's previous file, and report the changes."""
    previous = NearestNonNull(F.struct("path", "header"))
    pairs = prefix_scan(materialize(headers), ["site_id"], ["path"], previous=previous)
    return pairs.filter("header != previous.header").selectExpr(
        "path",
        "site_id",
        "previous.path AS previous_path",
        "sort_array(array_compact(array_except(header, previous.header))) AS added",
        "sort_array(array_compact(array_except(previous.header, header))) AS removed",
        "get(header, 1) IS DISTINCT FROM get(previous.header, 1) AS user_column_changed",
    )

"""Convert landed log workbooks into log archive rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.operators.log_files import log_date
from opsflow.operators.ordering import number_rows
from opsflow.operators.relational import skew_join

# Accepted workbook headers for each archive column.
LOG_HEADERS = {
    "user_name": ("用户", "账号"),
    "action": ("操作",),
    "logged_at": ("时间",),
    "terminal": ("终端",),
    "note": ("备注",),
}
SITE_DATE_KEYS = ["site_id", "log_date"]
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"
MAX_LOG_ID = 2**63 - 1


def with_rejection_reason(
    statuses: DataFrame,
    headers: DataFrame,
    archive: DataFrame,
    user_headers: Sequence[str],
) -> DataFrame:
    """Add each file's rejection `reason`, or null if the file should be archived.

    `statuses` must include each file's `digest`. The first loaded file by path is selected for each
    site and day, and is `stale` if it is byte-identical to the site's file for an earlier day.
    """
    dated_statuses = statuses.withColumn("log_date", log_date())
    first_seen_date = F.min("log_date").over(
        Window.partitionBy("site_id", "first.digest")
    )
    archived_days = (
        archive.select(*SITE_DATE_KEYS)
        .distinct()
        .withColumn("is_archived", F.lit(True))
    )
    selected_files = (
        dated_statuses.filter("status = 'loaded'")
        .groupBy(*SITE_DATE_KEYS)
        .agg(F.min(F.struct("path", "digest")).alias("first"))
        .withColumn("is_stale", first_seen_date < F.col("log_date"))
        .join(archived_days, SITE_DATE_KEYS, "left")
        .select("first.path", "is_stale", "is_archived")
    )
    reason = (
        F.when(F.expr("status != 'loaded'"), F.col("status"))
        .when(F.isnull("is_stale"), "second_of_day")
        .when(F.col("is_stale"), "stale")
        .when(F.col("is_archived"), "already_archived")
        .when(_find_header_position(user_headers).isNull(), "no_user_column")
    )
    return (
        dated_statuses.join(selected_files, "path", "left")
        .join(headers.select("path", "header"), "path", "left")
        .select(*dated_statuses.columns, reason.alias("reason"))
    )


def parse_log_rows(
    rows: DataFrame, files: DataFrame, header_aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Parse the non-blank sheet `rows` of `files` into archive columns using `header_aliases`."""
    non_blank_rows = rows.filter("exists(cells, cell -> cell IS NOT NULL)")
    column_exprs = {
        column: F.get("cells", _find_header_position(names) - 1)
        for column, names in header_aliases.items()
    }
    logged_at = F.when(F.col("logged_at").rlike(TIMESTAMP_PATTERN), F.col("logged_at"))
    return (
        skew_join(
            non_blank_rows, files.select("path", "log_date", "landed_at"), ["path"]
        )
        .withColumns(column_exprs)
        .withColumn("logged_at", logged_at.try_cast("timestamp_ntz"))
        .drop("header", "cells")
    )


def assign_log_ids(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Assign a sequential `log_id` above the archive's maximum, or below its minimum on overflow."""
    numbered = number_rows(rows, [], ["path", "row_no"], "log_id")
    min_id, max_id = archive.selectExpr(
        "nvl(min(log_id), 0)", "nvl(max(log_id), 0)"
    ).first()
    n_rows = numbered.count()
    offset = max_id if max_id + n_rows <= MAX_LOG_ID else min_id - n_rows - 1
    return numbered.withColumn("log_id", F.col("log_id") + offset)


def _find_header_position(names: Sequence[str]) -> Column:
    """Return the 1-based position of the first `header` entry in `names`, or null if none match."""
    position = F.array_position(
        F.transform("header", lambda name: name.isin([*names])), True
    )
    return F.when(position > 0, position.cast("int"))

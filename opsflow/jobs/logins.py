"""Batch jobs that merge daily log workbooks, build per-site reports and update the archive."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opsflow.operators import log_archive, logins
from opsflow.operators.log_files import WINDOW_DAYS, LogFiles, in_window, log_date
from opsflow.parallel import run_concurrently
from opsflow.scratch import materialize
from opsflow.sinks.reports import write_site_reports
from opsflow.sinks.tables import write_table
from opsflow.sources.folders import read_files
from opsflow.sources.tables import read_parquet


def merge_logs(
    spark: SparkSession,
    log_files: str,
    output: str,
    run_date: date,
    n_days: int = WINDOW_DAYS,
    input_format: str | None = None,
) -> DataFrame:
    """Merge each site's daily log workbooks in the window before the run date into one table.

    `log_files` is a directory of workbooks or a table of files. Overwrites `file_status`, which
    reports invalid files, and `merged_log`, which is partitioned by `log_date`.
    """
    files = read_files(spark, log_files, "log_files", input_format)
    logs = LogFiles(files, wanted=in_window(run_date, n_days), checkpoint=True)
    merged, _ = run_concurrently(
        spark,
        lambda: write_table(
            logs.merged(), f"{output}/merged_log", partition_by="log_date"
        ),
        lambda: write_table(logs.statuses(), f"{output}/file_status"),
    )
    return merged


def report_logins(
    spark: SparkSession,
    log_files: str,
    output: str,
    run_date: date,
    n_days: int = WINDOW_DAYS,
    input_format: str | None = None,
) -> DataFrame:
    """Merge the daily log workbooks, then report each site's totals and logins per user.

    Overwrites the outputs of `merge_logs`, the text files in `reports`, and the `report_lines`
    table, which contains the same lines as the text files.
    """
    merged = merge_logs(spark, log_files, output, run_date, n_days, input_format)
    lines = write_table(
        logins.report_lines(logins.with_user_name(merged)), f"{output}/report_lines"
    )
    write_site_reports(lines, f"{output}/reports")
    return lines


def archive_logs(
    spark: SparkSession,
    log_files: str,
    login_log: str,
    output: str,
    headers: Mapping[str, Sequence[str]] | None = None,
    input_format: str | None = None,
) -> DataFrame:
    """Backfill days missing from the log archive from the daily workbooks and return the new rows.

    Overwrites `archive` with the union of `login_log` and the new rows; only new rows have a `path`
    and `row_no`. Overwrites `unarchived_files` with the remaining files and their rejection reasons.
    `headers` provides site-specific header overrides for any of the archive's columns.
    """
    headers = {**log_archive.LOG_HEADERS, **(headers or {})}
    existing = read_parquet(spark, login_log, "login_log")
    files = read_files(spark, log_files, "log_files", input_format).selectExpr(
        "*", "sha2(content, 256) AS digest", "modified_at AS landed_at"
    )
    logs = LogFiles(files, wanted=log_date().isNotNull(), checkpoint=True)
    statuses = materialize(
        log_archive.with_rejection_reason(
            logs.statuses(), logs.headers(), existing, headers["user_name"]
        )
    )
    rows = materialize(
        log_archive.parse_log_rows(
            logs.rows(), statuses.filter("reason IS NULL"), headers
        )
    )
    combined = existing.unionByName(
        log_archive.assign_log_ids(rows, existing), allowMissingColumns=True
    )
    rejected = statuses.filter("reason IS NOT NULL").select(
        "path", "site_id", "reason", "detail"
    )
    archive, _ = run_concurrently(
        spark,
        lambda: write_table(combined, f"{output}/archive", partition_by="log_date"),
        lambda: write_table(rejected, f"{output}/unarchived_files"),
    )
    new_rows = archive.filter("path IS NOT NULL")
    return new_rows.select(
        "path", "row_no", "site_id", "log_date", *log_archive.LOG_HEADERS
    )

"""Queries on log workbooks and the archived log."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from opsflow.jobs.logins import archive_logs, merge_logs, report_logins
from opsflow.models.login_anomalies import score_account_days
from opsflow.models.login_habits import cluster_profiles, build_hourly_profiles
from opsflow.models.login_volume import forecast_volume
from opsflow.operators import log_quality, login_sketches, logins
from opsflow.operators.log_files import LogFiles, audit_window, detect_header_drift
from opsflow.plans.periods import (
    ARCHIVE_END,
    ARCHIVE_START,
    FORECAST_START,
    LOG_FILES_END,
)
from opsflow.scratch import new_scratch_path
from opsflow.sinks.tables import write_table
from opsflow.sources.tables import read_table, get_table_paths
from opsflow.streaming.logins import DailyLoginCounts, HourlyLogins, LogIngest
from opsflow.streaming.runner import load_in_batches, replay


def login_merge_job(
    spark: SparkSession, data_dir: str, run_date: date = LOG_FILES_END
) -> DataFrame:
    """Union each site's last ten daily workbooks by column name into one stored log."""
    output_dir = new_scratch_path(spark, "login_merge_job")
    return merge_logs(
        spark, *get_table_paths(data_dir, "log_files"), output_dir, run_date
    )


def login_report_job(
    spark: SparkSession, data_dir: str, run_date: date = LOG_FILES_END
) -> DataFrame:
    """Build each site's text report from its last ten daily workbooks and return the lines."""
    output_dir = new_scratch_path(spark, "login_report_job")
    return report_logins(
        spark, *get_table_paths(data_dir, "log_files"), output_dir, run_date
    )


def login_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed workbooks into the log archive and return the typed rows added."""
    input_paths = get_table_paths(data_dir, "log_files", "login_log")
    return archive_logs(
        spark, *input_paths, new_scratch_path(spark, "login_archive_job")
    )


def workbook_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed log file as loaded, empty, corrupt, errored or skipped."""
    return LogFiles(
        read_table(spark, data_dir, "log_files"), with_rows=False
    ).statuses()


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all loadable log workbooks as text cells with their workbook's header."""
    return LogFiles(read_table(spark, data_dir, "log_files")).rows().drop("site_id")


def log_window_audit(
    spark: SparkSession, data_dir: str, run_date: date = LOG_FILES_END
) -> DataFrame:
    """Audit each site's ten daily logs for missing, broken or stale files to refetch."""
    return audit_window(read_table(spark, data_dir, "log_files"), run_date)


def log_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in log workbooks, which can make the report count the wrong column."""
    logs = LogFiles(read_table(spark, data_dir, "log_files"), with_rows=False)
    return detect_header_drift(logs.headers())


def login_ranking(
    spark: SparkSession, data_dir: str, run_date: date = ARCHIVE_END
) -> DataFrame:
    """Rank all users by login count over the ten days before the run date."""
    recent_logins = logins.filter_recent_rows(
        read_table(spark, data_dir, "login_log"), run_date
    )
    return logins.rank_users(logins.count_logins(recent_logins))


def login_totals(
    spark: SparkSession, data_dir: str, run_date: date = ARCHIVE_END
) -> DataFrame:
    """Count log rows and users in the ten days before the run date, per site and overall."""
    return logins.totals(
        logins.filter_recent_rows(read_table(spark, data_dir, "login_log"), run_date)
    )


def login_report_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each site's report metrics for every past run date."""
    return logins.backfill_reports(read_table(spark, data_dir, "login_log"))


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions, which measure login frequency better than row counts."""
    return logins.sessionize(read_table(spark, data_dir, "login_log"))


def login_user_turnover(
    spark: SparkSession, data_dir: str, run_date: date = ARCHIVE_END
) -> DataFrame:
    """Identify new, retained and churned users between two consecutive reports."""
    return logins.compute_user_churn(read_table(spark, data_dir, "login_log"), run_date)


def login_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of user names, which inflate the reported distinct user counts."""
    return log_quality.find_name_variants(read_table(spark, data_dir, "login_log"))


def login_log_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing names, late entries and bad timestamps per site and day."""
    return log_quality.count_daily_quality_issues(
        read_table(spark, data_dir, "login_log")
    )


def login_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log in batches and return the upserted daily counts per user."""
    job = DailyLoginCounts(spark, new_scratch_path(spark, "login_counts_upsert"))
    return load_in_batches(job, read_table(spark, data_dir, job.source))


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log workbooks and return file counts by status and row counts per site."""
    job = LogIngest(spark, new_scratch_path(spark, "stream_log_ingest"))
    return replay(job, read_table(spark, data_dir, job.source))


def stream_login_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return the stored login and user counts per site and hour."""
    job = HourlyLogins(spark, new_scratch_path(spark, "stream_login_hourly"))
    return replay(job, read_table(spark, data_dir, job.source))


def login_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users in every ten-day window from stored daily sketches."""
    sketches = login_sketches.build_daily_sketches(
        read_table(spark, data_dir, "login_log")
    )
    stored_sketches = write_table(
        sketches, new_scratch_path(spark, "login_daily_summaries")
    )
    return login_sketches.estimate_window_users(stored_sketches)


def login_heavy_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts with at least 0.1% of all log rows in a single pass."""
    return login_sketches.find_heavy_hitters(read_table(spark, data_dir, "login_log"))


def login_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: date = ARCHIVE_START,
    first_day: date = FORECAST_START,
) -> DataFrame:
    """Forecast a week of row counts per site to help detect truncated or duplicated exports."""
    log = read_table(spark, data_dir, "login_log")
    return forecast_volume(log, train_from, first_day, first_day + timedelta(6))


def login_habit_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into four groups by active hours, from overnight to evening."""
    return cluster_profiles(
        build_hourly_profiles(read_table(spark, data_dir, "login_log"))
    )


def login_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's daily activity against its baseline and flag possible misuse."""
    return score_account_days(read_table(spark, data_dir, "login_log"))

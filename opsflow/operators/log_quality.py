"""Checks for data quality issues in the log archive that distort the login reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.text import normalize_text
from opsflow.operators.logins import count_logins
from opsflow.operators.relational import skew_join
from opsflow.scratch import materialize


def find_name_variants(log: DataFrame) -> DataFrame:
    """Find likely spelling variants of a site's user names, which reports count as separate users.

    Among names that differ only in case, width or whitespace, the most frequent is the `usual_name`.
    """
    login_counts = count_logins(log.filter("user_name IS NOT NULL"), ["site_id"])
    normalized_names = materialize(
        login_counts.withColumn("spelling", normalize_text("user_name"))
    )
    canonical_names = normalized_names.groupBy("site_id", "spelling").agg(
        F.expr("min_by(user_name, struct(-n_logins, user_name)) AS usual_name"),
        F.sum("n_logins").alias("n_all_spellings"),
    )
    return (
        skew_join(normalized_names, canonical_names, ["site_id", "spelling"])
        .filter("user_name != usual_name")
        .select("site_id", "user_name", "n_logins", "usual_name", "n_all_spellings")
    )


def count_daily_quality_issues(log: DataFrame) -> DataFrame:
    """Count duplicates, null users, late arrivals and null or implausible timestamps per site and day.

    Each day's export is expected to land the next day. Entries that arrive later miss a report.
    """
    checks = {
        "n_unnamed": "user_name IS NULL",
        "n_late": "date(landed_at) > log_date + 1",
        "n_untimed": "logged_at IS NULL",
        "n_wrong_clock": "abs(datediff(date(logged_at), log_date)) > 1",
    }
    flags = (F.expr(condition).alias(name) for name, condition in checks.items())
    entries = log.groupBy("site_id", "log_date", "log_id", *flags).count()
    return entries.groupBy("site_id", "log_date").agg(
        F.count("*").alias("n_entries"),
        F.expr("sum(count - 1) AS n_copies"),
        *(F.count_if(name).alias(name) for name in checks),
    )

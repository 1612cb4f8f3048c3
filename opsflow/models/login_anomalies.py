"""Anomaly detection on daily account activity.

Each day is compared with a leave-one-out baseline of the account's other days, so a spike cannot
inflate its own baseline. Each signal is scored as surprisal, roughly the negative natural log of
its baseline probability, so scores are additive: 3 is about one day in 20, and 9 one day in 8,000.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.operators.logins import ACCOUNT_KEYS, get_timestamped_entries
from opsflow.scratch import materialize

# The action that the control system logs for a failed login.
FAILED_LOGIN = "登录失败"

ALERT_THRESHOLD = 9.0
REASON_THRESHOLD = 3.0
MIN_BASELINE_DAYS = 5
# Additive smoothing: the pseudocount, in days, for an unseen hour or terminal.
SMOOTHING_DAYS = 0.1
# Entries cluster in sessions, so daily counts have at least this multiple of the Poisson variance.
MIN_DISPERSION = 4
# Prior for an account's failure rate: one failure per this many entries.
ENTRIES_PER_FAILURE = 20
# Cap the baseline failure rate so that two attacks cannot mask each other.
MAX_BASELINE_FAILURE_RATE = 0.2

ACCOUNT_DAY_KEYS = [*ACCOUNT_KEYS, "day"]
SIGNALS = ("hours", "terminals", "volume", "failures")


def score_account_days(
    log: DataFrame, alert_threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return per-signal scores, their sum, `is_anomaly` and `reasons` for each account and day.

    The signals are unusual hours, unusual terminals, high entry volume and excess failed logins.
    An account with fewer than `MIN_BASELINE_DAYS` other days has too little history and is scored
    on failures only. Every window partition has at most one row per calendar day.
    """
    entries = get_timestamped_entries(
        log,
        F.col("log_date").alias("day"),
        F.hour("logged_at").alias("hour"),
        "terminal",
        (F.col("action") == FAILED_LOGIN).alias("failed"),
    )
    activity = materialize(
        entries.groupBy(*ACCOUNT_DAY_KEYS, "hour", "terminal").agg(
            F.count("*").alias("n"), F.count_if("failed").alias("n_failed")
        )
    )
    # Activity in an hour also counts towards the baseline of the two adjacent hours.
    hours = activity.selectExpr(
        *ACCOUNT_DAY_KEYS,
        "stack(3, hour, n, (hour + 1) % 24, 0L, (hour + 23) % 24, 0L) AS (hour, n)",
    )
    daily_stats = (
        _with_baseline_totals(activity)
        .join(_mean_log_frequency(hours, "hour"), ACCOUNT_DAY_KEYS)
        .join(_mean_log_frequency(activity, "terminal"), ACCOUNT_DAY_KEYS, "left")
    )
    reasons = ", ".join(
        f"IF({signal}_score >= {REASON_THRESHOLD}, '{signal}', NULL)"
        for signal in SIGNALS
    )
    return _with_scores(daily_stats).selectExpr(
        "*",
        f"round({' + '.join(f'{signal}_score' for signal in SIGNALS)}, 3) AS score",
        f"score >= {alert_threshold} AS is_anomaly",
        f"array_compact(array({reasons})) AS reasons",
    )


def _mean_log_frequency(activity: DataFrame, column: str) -> DataFrame:
    """Average, over each day's entries, the log count of other days with their `column` value."""
    other_days = F.count("*").over(Window.partitionBy(*ACCOUNT_KEYS, column)) - 1
    return (
        activity.filter(F.col(column).isNotNull())
        .groupBy(*ACCOUNT_DAY_KEYS, column)
        .agg(F.sum("n").alias("n"))
        .withColumn("seen", F.ln(other_days + SMOOTHING_DAYS))
        .groupBy(*ACCOUNT_DAY_KEYS)
        .agg(F.expr(f"sum(n * seen) / sum(n) AS {column}_familiarity"))
    )


def _with_baseline_totals(activity: DataFrame) -> DataFrame:
    """Return counts per account and day, with leave-one-out totals over the other days."""
    daily_values = {
        "other_days": F.lit(1),
        "other_entries": F.col("n_entries"),
        "other_squares": F.pow("n_entries", 2),
        "other_failed": F.col("n_failed"),
    }
    account_window = Window.partitionBy(*ACCOUNT_KEYS)
    return (
        activity.groupBy(*ACCOUNT_DAY_KEYS)
        .agg(F.sum("n").alias("n_entries"), F.sum("n_failed").alias("n_failed"))
        .withColumns(
            {
                name: F.sum(value).over(account_window) - value
                for name, value in daily_values.items()
            }
        )
    )


def _poisson_surprise_sql(observed: str, expected: str) -> str:
    """Build SQL for the surprisal of a count that exceeds its Poisson expectation."""
    return f"IF({observed} > {expected}, {observed} * ln({observed} / {expected}) - {observed} + {expected}, 0)"


def _with_scores(daily_stats: DataFrame) -> DataFrame:
    baselines = daily_stats.selectExpr(
        "*",
        "try_divide(other_entries, other_days) AS usual_entries",
        "try_divide(other_squares, other_entries) - usual_entries AS dispersion",
        f"(other_failed + 1) / (other_entries + {ENTRIES_PER_FAILURE}) AS failure_share",
        f"n_entries * least(failure_share, {MAX_BASELINE_FAILURE_RATE}) AS usual_failed",
    )
    # Double the measured dispersion, since a few weeks of data rarely include the legitimate peak.
    adjusted_dispersion = f"greatest(2 * dispersion, {MIN_DISPERSION})"
    deviation_exprs = {
        "hours": f"ln(other_days + {SMOOTHING_DAYS}) - hour_familiarity",
        "terminals": f"ln(other_days + {SMOOTHING_DAYS}) - terminal_familiarity",
        "volume": f"{_poisson_surprise_sql('n_entries', 'usual_entries')} / {adjusted_dispersion}",
    }
    scores = {
        signal: f"IF(other_days >= {MIN_BASELINE_DAYS}, {sql}, 0)"
        for signal, sql in deviation_exprs.items()
    }
    scores["failures"] = _poisson_surprise_sql("n_failed", "usual_failed")
    return baselines.selectExpr(
        *ACCOUNT_DAY_KEYS,
        "n_entries",
        "n_failed",
        "usual_entries",
        *(
            f"round(greatest({scores[signal]}, 0), 3) AS {signal}_score"
            for signal in SIGNALS
        ),
    )

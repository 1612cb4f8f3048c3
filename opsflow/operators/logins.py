"""Login reports and usage analytics for the room control system.

Reports count every log row as a login, including duplicates. Behavioural analyses deduplicate
entries first. User names are always compared by exact match.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import explode_run_dates, epoch_micros, get_trailing_window
from opsflow.operators.log_files import WINDOW_DAYS
from opsflow.operators.ordering import label_runs, number_rows
from opsflow.operators.relational import (
    filter_non_null_keys,
    skew_join,
    get_partition_count,
)
from opsflow.scratch import materialize

ACCOUNT_KEYS = ["site_id", "user_name"]
BLOCK_KEYS = [*ACCOUNT_KEYS, "block", "salt"]
SESSION_GAP = timedelta(minutes=30)
SLOTS_PER_BLOCK = 48
# The minimum support that Spark's freqItems accepts.
MIN_FREQUENT_ITEM_SUPPORT = 1e-4
USER_COLUMN_INDEX = 1

# Report line templates: total rows, distinct users, and per-user login count.
TOTAL_LINE_FORMAT = "总数据行数: %d"
USER_COUNT_LINE_FORMAT = "登录涉及人数： %d"
USER_LINE_FORMAT = "%s 出现次数: %d"


def filter_recent_rows(
    log: DataFrame, run_date: date, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the rows whose `log_date` falls in the `n_days` before `run_date`."""
    return log.filter(F.col("log_date").between(*get_trailing_window(run_date, n_days)))


def with_user_name(
    merged_log: DataFrame, column_index: int = USER_COLUMN_INDEX
) -> DataFrame:
    """Add `user_name`, selected by column index because its header varies between exports."""
    return merged_log.withColumn("user_name", F.get("cells", column_index))


def get_timestamped_entries(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the account keys and `columns` of deduplicated entries with a user and timestamp."""
    valid_rows = log.filter("user_name IS NOT NULL AND logged_at IS NOT NULL")
    return (
        valid_rows.select("log_id", *ACCOUNT_KEYS, *columns).distinct().drop("log_id")
    )


def count_logins(log: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count logins per `keys` and user as `n_logins`. Rows without a user are grouped under null."""
    return log.groupBy(*keys, "user_name").agg(F.count("*").alias("n_logins"))


def rank_users(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rank non-null users within `keys` as `rank_no`, by login count descending, then by name."""
    named_users = counts.filter("user_name IS NOT NULL")
    return number_rows(named_users, keys, [F.desc("n_logins"), "user_name"], "rank_no")


def _total_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(n_logins), 0) AS n_rows"),
        F.expr("coalesce(sum(IF(user_name IS NULL, n_logins, 0)), 0) AS n_unnamed"),
        F.expr("count(user_name) AS n_users"),
    ]


def totals(log: DataFrame) -> DataFrame:
    """Count rows, null-user rows and distinct users, per site and overall (null `site_id`)."""
    counts = count_logins(log, ["site_id"])
    per_site = counts.groupBy("site_id").agg(*_total_aggregates())
    per_user = counts.groupBy("user_name").agg(F.sum("n_logins").alias("n_logins"))
    return per_site.unionByName(
        per_user.agg(*_total_aggregates()), allowMissingColumns=True
    )


def report_lines(log: DataFrame) -> DataFrame:
    """Build each site's report as numbered lines: two totals, a blank line, then ranked users."""
    counts = count_logins(log, ["site_id"])
    header = [
        F.format_string(TOTAL_LINE_FORMAT, "n_rows"),
        F.format_string(USER_COUNT_LINE_FORMAT, "n_users"),
        F.lit(""),
    ]
    header_lines = (
        counts.groupBy("site_id")
        .agg(*_total_aggregates())
        .select("site_id", F.posexplode(F.array(*header)).alias("offset", "line"))
        .selectExpr("site_id", "offset + 1L AS line_no", "line")
    )
    user_lines = rank_users(counts, ["site_id"]).select(
        "site_id",
        (F.col("rank_no") + len(header)).alias("line_no"),
        F.format_string(USER_LINE_FORMAT, "user_name", "n_logins").alias("line"),
    )
    return header_lines.unionByName(user_lines)


def backfill_reports(log: DataFrame, n_days: int = WINDOW_DAYS) -> DataFrame:
    """Compute each site's totals and top user for every run date with data in its window.

    Rows are pre-aggregated to daily counts before being exploded into their trailing windows.
    Repartitioning by account first lets the exploded rows be summed without a shuffle.
    """
    top_user_sql = "min(IF(user_name IS NULL, NULL, struct(-n_logins AS negated, user_name))) AS top"
    return (
        count_logins(log, ["site_id", "log_date"])
        .repartition(*ACCOUNT_KEYS)
        .withColumn("run_date", explode_run_dates("log_date", n_days))
        .groupBy("site_id", "run_date", "user_name")
        .agg(F.sum("n_logins").alias("n_logins"))
        .groupBy("site_id", "run_date")
        .agg(*_total_aggregates(), F.expr(top_user_sql))
        .selectExpr("*", "top.user_name AS top_user", "-top.negated AS top_logins")
        .drop("n_unnamed", "top")
    )


def compute_user_churn(
    log: DataFrame, run_date: date, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count each account's logins in the last two windows and label it new, kept or lapsed."""
    is_current = F.col("log_date") >= get_trailing_window(run_date, n_days)[0]
    change_sql = "CASE WHEN n_previous = 0 THEN 'new' WHEN n_current = 0 THEN 'lapsed' ELSE 'kept' END"
    return (
        filter_recent_rows(log, run_date, 2 * n_days)
        .filter("user_name IS NOT NULL")
        .groupBy(*ACCOUNT_KEYS)
        .agg(
            F.count_if(~is_current).alias("n_previous"),
            F.count_if(is_current).alias("n_current"),
        )
        .withColumn("change", F.expr(change_sql))
    )


def sessionize(log: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each account's entries into sessions, with consecutive entries at most `gap` apart.

    Time is bucketed into slots of length `gap`, so an account's entries in one slot always share a
    session. Entries are shuffled once, by account and block of consecutive slots, and most sessions
    fit within one block. Only those in a block's first or last slot, or in a salted block, are
    shuffled again to be merged.
    """
    gap_micros = gap // timedelta(microseconds=1)
    if gap_micros <= 0:
        raise ValueError(f"The gap between visits must be positive, not {gap}.")
    block_micros = SLOTS_PER_BLOCK * gap_micros
    blocks = _partition_by_time_block(log, block_micros)
    micros = epoch_micros(F.col("logged_at"))
    entries = get_timestamped_entries(blocks, "block", "salt", "logged_at", "terminal")
    block_sessions = materialize(
        label_runs(
            entries.withColumns({"start": micros, "end": micros}),
            BLOCK_KEYS,
            gap_micros,
        )
        .groupBy(*BLOCK_KEYS, "run_start")
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.count("*").alias("n_entries"),
            F.collect_set("terminal").alias("terminals"),
        )
    )
    is_complete = (
        F.isnull("salt")
        & (F.col("run_start") - F.col("block") >= gap_micros)
        & (epoch_micros(F.col("ended_at")) - F.col("block") < block_micros - gap_micros)
    )
    n_terminals = F.size("terminals").cast("bigint").alias("n_terminals")
    return (
        block_sessions.filter(is_complete)
        .select(*ACCOUNT_KEYS, "started_at", "ended_at", "n_entries", n_terminals)
        .unionByName(
            _merge_partial_sessions(block_sessions.filter(~is_complete), gap_micros)
        )
    )


def _partition_by_time_block(log: DataFrame, block_micros: int) -> DataFrame:
    """Repartition rows with non-null account keys by account and `block`, a time bucket's start.

    A skewed block, which may exceed one task's share of the log, is salted across all partitions.
    Duplicates of an entry get the same `salt`. All other blocks have a null `salt`.
    """
    # Each task deduplicates, sorts and aggregates, so use smaller partitions than a plain shuffle.
    n_partitions = 4 * get_partition_count(log)
    micros = epoch_micros(F.col("logged_at"))
    with_block = filter_non_null_keys(log, ACCOUNT_KEYS).withColumn(
        "block", micros - F.pmod(micros, block_micros)
    )
    key_hash = F.xxhash64(*ACCOUNT_KEYS, "block")
    support = max(1 / n_partitions, MIN_FREQUENT_ITEM_SUPPORT)
    (hot_keys,) = (
        with_block.select(key_hash.alias("key")).freqItems(["key"], support).first()
    )
    salt = F.when(key_hash.isin(hot_keys), F.pmod(F.hash("log_id"), n_partitions))
    return with_block.withColumn("salt", salt).repartition(n_partitions, *BLOCK_KEYS)


def _merge_partial_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge partial sessions into complete ones, sorting one row per slot even for hot keys."""
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]
    slot = F.col("run_start") - F.pmod("run_start", gap_micros)
    with_slot = partial_sessions.withColumn("slot", slot).drop("run_start")
    slots = (
        with_slot.groupBy(*ACCOUNT_KEYS, "slot")
        .agg(*time_bounds)
        .withColumns(
            {
                "start": epoch_micros(F.col("started_at")),
                "end": epoch_micros(F.col("ended_at")),
            }
        )
    )
    slot_sessions = label_runs(slots, ACCOUNT_KEYS, gap_micros).select(
        *ACCOUNT_KEYS, "slot", "run_start"
    )
    return (
        skew_join(with_slot, slot_sessions, [*ACCOUNT_KEYS, "slot"])
        .select("*", F.posexplode_outer("terminals").alias("position", "terminal"))
        .groupBy(*ACCOUNT_KEYS, "run_start")
        .agg(
            *time_bounds,
            F.expr("sum(IF(position > 0, 0, n_entries)) AS n_entries"),
            F.count_distinct("terminal").alias("n_terminals"),
        )
        .drop("run_start")
    )

"""Approximate aggregates over the full log, using fixed-size sketches to avoid a shuffle by user."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.functions.sketches import estimate_distinct_names, build_name_sketch
from opsflow.functions.times import explode_run_dates
from opsflow.operators.log_files import WINDOW_DAYS

# Merge sketches in two stages through this many groups, so no single task receives them all.
MERGE_GROUPS = 256


def build_daily_sketches(log: DataFrame) -> DataFrame:
    """Return each day's exact row count and a mergeable sketch of its distinct users."""
    return log.groupBy("log_date").agg(
        F.count("*").alias("n_rows"), build_name_sketch("user_name").alias("users")
    )


def estimate_window_users(
    daily_sketches: DataFrame, n_days: int = WINDOW_DAYS
) -> DataFrame:
    """Count rows and estimate distinct users in the trailing window before each run date.

    `daily_sketches` is the output of `build_daily_sketches`.
    """
    return (
        daily_sketches.withColumn("run_date", explode_run_dates("log_date", n_days))
        .groupBy("run_date")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            estimate_distinct_names("users").alias("approx_users"),
        )
    )


def find_heavy_hitters(log: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find users with at least `1 / inverse_support` of non-null user rows, with estimated counts.

    A frequent-items sketch tracking `10 * inverse_support` names has an error below a quarter of
    that threshold. Filtering at three quarters of the threshold therefore gives no false negatives
    and excludes all users below half of it.
    """
    max_items_tracked = 10 * inverse_support
    partial_sketches = (
        log.filter("user_name IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(user_name, {max_items_tracked}) AS sketch"
            ),
            F.count("*").alias("n_rows"),
        )
    )
    # Group by a constant so an empty log yields no rows; a global aggregate would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n_rows").alias("n_total"),
    )
    candidates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (user_name, approx_logins)",
        "n_total",
    )
    return candidates.filter(f"approx_logins * {4 * inverse_support} >= n_total * 3")

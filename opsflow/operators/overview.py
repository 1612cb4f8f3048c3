"""Daily operations summary of logins, rooms and devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.operators.devices import get_command_outcomes
from opsflow.operators.rooms import SITE_DAY_KEYS, commands, summarise_days
from opsflow.scratch import materialize


def build_daily_overview(
    rooms: DataFrame,
    site_days: DataFrame,
    registry: DataFrame,
    log: DataFrame,
    acks: DataFrame,
) -> DataFrame:
    """Build one row per planned site and day, aggregating inputs to that grain before joining."""
    rooms = materialize(rooms)
    login_counts = log.groupBy("site_id", F.col("log_date").alias("day")).agg(
        F.count("*").alias("n_logins"), F.count_distinct("user_name").alias("n_users")
    )
    command_counts = (
        get_command_outcomes(commands(rooms, site_days, registry), acks)
        .groupBy(*SITE_DAY_KEYS)
        .agg(
            F.count("*").alias("n_commands"),
            F.expr("count_if(outcome = 'failed') AS n_failed"),
            F.expr("count_if(outcome = 'no_ack') AS n_no_ack"),
        )
    )
    day_summaries = summarise_days(rooms, site_days)
    return (
        login_counts.join(day_summaries, SITE_DAY_KEYS, "right")
        .join(command_counts, SITE_DAY_KEYS, "left")
        .fillna(0)
    )

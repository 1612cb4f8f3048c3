"""Room device acknowledgement metrics. Duplicate acks count once; each retry counts separately."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import (
    MICROS_PER_SECOND,
    at_hour,
    micros_between,
    micros_to_seconds,
)
from opsflow.operators.ordering import NearestNonNull, label_runs, prefix_scan
from opsflow.operators.relational import latest, skew_join
from opsflow.operators.rooms import (
    OFF,
    OFF_HOUR,
    ON,
    ON_HOUR,
    ROOM_KEYS,
    ROOM_DAY_KEYS,
    SITE_DAY_KEYS,
    due_at,
    build_off_commands,
)

COMMAND_KEYS = [*ROOM_DAY_KEYS, "v"]
ACK_ORDER = ["acked_at", "ack_id"]
IS_SWITCH = f"v IN ('{ON}', '{OFF}')"

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _join_latest_acks(
    commands: DataFrame, acks: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Add the `outcome`, `response` and `acked_at` of each command's latest ack."""
    return commands.join(
        latest(acks, COMMAND_KEYS, ACK_ORDER, **extra_aggs), COMMAND_KEYS, "left"
    ).selectExpr(
        *commands.columns,
        "CASE WHEN ok THEN 'ok' WHEN ack_id IS NULL THEN 'no_ack' ELSE 'failed' END AS outcome",
        *extra_aggs,
        "response",
        "acked_at",
    )


def get_command_outcomes(commands: DataFrame, acks: DataFrame) -> DataFrame:
    """Add each command's `outcome`, based on its latest ack, and its distinct ack count."""
    ack_counts = acks.groupBy(*COMMAND_KEYS).agg(
        F.count_distinct("ack_id").alias("n_acks")
    )
    outcomes = (
        _join_latest_acks(commands, acks)
        .join(ack_counts, COMMAND_KEYS, "left")
        .fillna(0, ["n_acks"])
    )
    return outcomes.select(
        *commands.columns, "outcome", "n_acks", "response", "acked_at"
    )


def get_outcomes_from_distinct_acks(commands: DataFrame, acks: DataFrame) -> DataFrame:
    """Like `get_command_outcomes`, but in one pass over `acks`. Requires `ack_id` to be unique."""
    return _join_latest_acks(commands, acks, n_acks=F.count("ack_id")).fillna(
        0, ["n_acks"]
    )


def power_off_outcomes(
    site_days: DataFrame, registry: DataFrame, acks: DataFrame
) -> DataFrame:
    """Return every evening power-off command with its `outcome` and the device's `response`."""
    outcomes = _join_latest_acks(
        build_off_commands(site_days, registry), acks.filter(f"v = '{OFF}'")
    )
    return outcomes.drop("acked_at")


def find_unplanned_switches(
    commands: DataFrame, site_days: DataFrame, acks: DataFrame
) -> DataFrame:
    """Find confirmed switches on planned days that match no command, per room, day and value."""
    switches = (
        _get_confirmed_switches(acks, *ROOM_DAY_KEYS)
        .groupBy(*COMMAND_KEYS)
        .agg(F.count("*").alias("n_acks"), F.min("acked_at").alias("first_acked_at"))
    )
    unplanned = switches.join(commands, COMMAND_KEYS, "left_anti")
    return skew_join(unplanned, site_days, SITE_DAY_KEYS, "left_semi")


def build_switch_report(booked_rooms: DataFrame, acks: DataFrame) -> DataFrame:
    """Report each booked room's morning power-on outcome, or `manual` if it is not automated."""
    commands = booked_rooms.filter("is_auto").withColumn("v", F.lit(ON))
    manual_outcomes = booked_rooms.filter("NOT is_auto").withColumn(
        "outcome", F.lit("manual")
    )
    auto_outcomes = _join_latest_acks(commands, acks.filter(f"v = '{ON}'")).select(
        *manual_outcomes.columns
    )
    return auto_outcomes.unionByName(manual_outcomes).select(
        *SITE_DAY_KEYS, "room_text", "outcome"
    )


def find_registry_conflicts(registry: DataFrame, acks: DataFrame) -> DataFrame:
    """Find conflicts within the registry or with device acks, one row per room and finding."""
    address_counts = registry.groupBy("site_id", "address").agg(
        F.count("*").alias("n_at_address")
    )
    ack_summary = acks.groupBy(*ROOM_KEYS).agg(
        F.bool_or("ok").alias("confirmed"),
        F.expr(f"bool_or(ok AND v = '{ON}') AS switched_on"),
    )
    checks = {
        "shared_address": "n_at_address > 1",
        "never_confirmed": "address IS NOT NULL AND confirmed IS NOT TRUE",
        "denied_switched_on": "denied AND switched_on",
        "unregistered": "address IS NULL",
    }
    findings_sql = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    return (
        skew_join(registry, address_counts, ["site_id", "address"])
        .join(ack_summary, ROOM_KEYS, "full")
        .selectExpr(
            *ROOM_KEYS,
            f"explode(array_compact(array({findings_sql}))) AS finding",
            "address",
        )
    )


def _get_confirmed_switches(acks: DataFrame, *columns: str) -> DataFrame:
    return (
        acks.filter(f"ok AND {IS_SWITCH}").select(*ACK_ORDER, "v", *columns).distinct()
    )


def get_powered_intervals(acks: DataFrame) -> DataFrame:
    """Return the intervals from each confirmed off-to-on transition to the next confirmed off."""
    switches = prefix_scan(
        _get_confirmed_switches(acks, *ROOM_KEYS),
        ROOM_KEYS,
        ACK_ORDER,
        state_before=NearestNonNull(F.col("v")),
        off_at=NearestNonNull(F.expr(f"IF(v = '{OFF}', acked_at, NULL)"), later=True),
    )
    return switches.filter(
        f"v = '{ON}' AND state_before IS DISTINCT FROM '{ON}'"
    ).select(
        F.col("ack_id").alias("on_ack_id"),
        *ROOM_KEYS,
        F.col("acked_at").alias("on_at"),
        "off_at",
        micros_to_seconds(micros_between(F.col("acked_at"), F.col("off_at"))).alias(
            "powered_seconds"
        ),
        F.expr("date(off_at) > date(acked_at) AS overnight"),
    )


def compute_wasted_power(
    intervals: DataFrame, booked_rooms: DataFrame, site_days: DataFrame, as_of: date
) -> DataFrame:
    """Compute wasted power seconds per room and calendar day from `get_powered_intervals` output.

    Powered time from the evening command to the morning one is always wasted. During operating hours,
    it is wasted only if the day's ledger is readable and has no booking for the room. Without a readable
    ledger, `booked` is null. Open intervals count until the start of `as_of` and are flagged `still_on`.
    """
    day = F.col("day")

    def sum_powered_micros(from_hour: int, to_hour: int) -> Column:
        start = F.greatest("on_at", at_hour(day, from_hour))
        end = F.least("until", at_hour(day, to_hour))
        return F.sum(micros_between(start, F.greatest(start, end)))

    daily_usage = (
        intervals.withColumn(
            "until", F.nvl("off_at", F.greatest("on_at", at_hour(F.lit(as_of), 0)))
        )
        .withColumn("day", F.expr("explode(sequence(date(on_at), date(until)))"))
        .groupBy(*ROOM_DAY_KEYS)
        .agg(
            sum_powered_micros(0, 24).alias("all_day"),
            sum_powered_micros(ON_HOUR, OFF_HOUR).alias("in_hours"),
            F.expr("bool_or(off_at IS NULL) AS still_on"),
        )
        .filter("all_day > 0")
        .join(booked_rooms.filter("source = 'ledger'"), ROOM_DAY_KEYS, "left")
    )
    return (
        skew_join(daily_usage, site_days, SITE_DAY_KEYS, "left")
        .withColumn("booked", F.expr("IF(ledger_ok, n_bookings IS NOT NULL, NULL)"))
        .select(
            *ROOM_DAY_KEYS,
            "booked",
            micros_to_seconds(F.col("all_day")).alias("powered_seconds"),
            micros_to_seconds(F.expr("all_day - IF(NOT booked, 0, in_hours)")).alias(
                "wasted_seconds"
            ),
            "still_on",
        )
    )


def find_failure_streaks(outcomes: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive days on which a room's off command was not confirmed."""
    epoch_day = F.unix_date("day")
    failed_days = outcomes.filter("outcome != 'ok'").withColumns(
        {"start": epoch_day, "end": epoch_day}
    )
    return (
        label_runs(failed_days, ROOM_KEYS, max_gap=1)
        .groupBy(*ROOM_KEYS, "run_start")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("n_days"),
            F.expr("count_if(outcome = 'no_ack') AS n_silent"),
        )
        .filter(f"n_days >= {min_days}")
        .drop("run_start")
    )


def estimate_delay_quantiles(acks: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds from due time to confirmation, per site and command."""
    delay = micros_between(due_at(), F.col("acked_at")) / MICROS_PER_SECOND
    quantiles = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        _get_confirmed_switches(acks, *SITE_DAY_KEYS)
        .groupBy("site_id", "v")
        .agg(F.count("*").alias("n_acks"), quantiles.alias("at"))
        .selectExpr(
            "site_id", "v", "n_acks", "at[0] AS p50", "at[1] AS p95", "at[2] AS p99"
        )
    )


def since_last_success(acks: DataFrame) -> DataFrame:
    """Keep each room's last successful ack and later failures, which fully determine its state."""
    sort_key = f"struct({', '.join(ACK_ORDER)})"
    last_successes = (
        acks.filter("ok")
        .groupBy(*ROOM_KEYS)
        .agg(F.expr(f"max({sort_key}) AS last_success"))
    )
    return (
        skew_join(acks, last_successes, ROOM_KEYS, "left")
        .filter(f"last_success IS NULL OR {sort_key} >= last_success")
        .drop("last_success")
        .distinct()
    )


def device_states(recent_acks: DataFrame) -> DataFrame:
    """Return each room's power state and open failure count from `since_last_success` output."""
    return recent_acks.groupBy(*ROOM_KEYS).agg(
        F.expr(f"bool_or(v = '{ON}') FILTER (WHERE ok) AS is_on"),
        F.expr("count_if(ok IS NOT TRUE) AS n_open_failures"),
        F.max("acked_at").alias("last_acked_at"),
    )

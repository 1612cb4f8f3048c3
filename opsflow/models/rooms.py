"""Forecast room bookings and device failures using hierarchical shrinkage of observed rates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.times import at_hour
from opsflow.operators.devices import ACK_ORDER, power_off_outcomes
from opsflow.operators.relational import skew_join
from opsflow.operators.rooms import OFF, ON, ROOM_KEYS, ROOM_DAY_KEYS, expand_room_days
from opsflow.scratch import materialize

# Staff receive the nightly risk scores at this hour, so later acks must not leak into the features.
BRIEFING_HOUR = 21
RECENT_DAYS = 14


def predict_rates(
    samples: DataFrame,
    label: str,
    first_day: date,
    levels: Sequence[tuple[Sequence[str], float]],
) -> DataFrame:
    """Predict `rate` for samples on or after `first_day` from the labels of earlier samples.

    The estimate starts at the global rate. Each level, a pair of grouping keys and prior weight,
    then updates it towards the group's observed rate, counting the current estimate as that many
    pseudo-observations. Groups with little history therefore stay close to the broader estimate.
    """
    samples = materialize(samples)
    history = samples.filter(F.col("day") < first_day)
    counts = [F.count_if(label).alias("n_true"), F.count("*").alias("n_cases")]
    n_true, n_samples = history.agg(*counts).first()
    global_rate = F.lit((n_true + 1) / (n_samples + 2))
    predictions = samples.filter(F.col("day") >= first_day).withColumn(
        "rate", global_rate
    )
    for keys, weight in levels:
        smoothed_rate = F.expr(
            f"coalesce((n_true + {weight} * rate) / (n_cases + {weight}), rate)"
        )
        with_counts = skew_join(
            predictions, history.groupBy(*keys).agg(*counts), keys, "left"
        )
        predictions = with_counts.withColumn("rate", smoothed_rate).drop(
            "n_true", "n_cases"
        )
    return predictions


def forecast_bookings(
    booked_rooms: DataFrame, site_days: DataFrame, registry: DataFrame, first_day: date
) -> DataFrame:
    """Predict the `probability` of a ledger booking per automated room and day from `first_day`.

    Courses recur weekly, so a room's history on the same weekday is the strongest predictor.
    """
    ledger_bookings = booked_rooms.filter("source = 'ledger'").selectExpr(
        *ROOM_DAY_KEYS, "true AS booked"
    )
    samples = (
        expand_room_days(registry.filter("NOT denied"), site_days.filter("ledger_ok"))
        .join(ledger_bookings, ROOM_DAY_KEYS, "left")
        .selectExpr(
            *ROOM_DAY_KEYS, "booked IS TRUE AS booked", "weekday(day) AS weekday"
        )
        .withColumn("is_weekend", F.col("weekday") >= 5)
    )
    levels = [
        (["weekday"], 10),
        ([*ROOM_KEYS, "is_weekend"], 10),
        ([*ROOM_KEYS, "weekday"], 2),
    ]
    predictions = predict_rates(samples, "booked", first_day, levels)
    return predictions.selectExpr(*ROOM_DAY_KEYS, "booked", "rate AS probability")


def forecast_failures(
    site_days: DataFrame, registry: DataFrame, acks: DataFrame, first_day: date
) -> DataFrame:
    """Predict the `risk` of an unconfirmed power-off command per room and day from `first_day`.

    Device failures tend to persist. The features are that morning's ack status, the previous two
    evenings' statuses and the number of recent evening failures, all as of the briefing time.
    """
    next_briefing = at_hour(F.expr(f"IF(v = '{ON}', day, day + 1)"), BRIEFING_HOUR)
    latest_status = f"max_by(IF(ok, 'ok', 'failed'), struct({', '.join(ACK_ORDER)}))"
    ack_statuses = (
        acks.filter(F.col("acked_at") < next_briefing)
        .groupBy(*ROOM_DAY_KEYS)
        .agg(
            F.expr(f"{latest_status} FILTER (WHERE v = '{ON}') AS morning"),
            F.expr(f"{latest_status} FILTER (WHERE v = '{OFF}') AS evening"),
        )
    )
    room_window = Window.partitionBy(*ROOM_KEYS).orderBy("day")
    n_recent_failures = F.sum(F.expr("int(evening != 'ok')")).over(
        room_window.rowsBetween(-RECENT_DAYS, -1)
    )
    samples = (
        power_off_outcomes(site_days, registry, acks)
        .selectExpr(*ROOM_DAY_KEYS, "outcome != 'ok' AS failed")
        .join(ack_statuses, ROOM_DAY_KEYS, "left")
        .fillna("silent", ["morning", "evening"])
        .withColumns(
            {
                "last_evening": F.lag("evening", 1, "unknown").over(room_window),
                "bad_before": F.lag(F.col("evening") != "ok", 2, False).over(
                    room_window
                ),
                "bad_lately": F.least(
                    F.coalesce(n_recent_failures, F.lit(0)), F.lit(4)
                ),
            }
        )
    )
    feature_cols = ["morning", "last_evening", "bad_before", "bad_lately"]
    levels = [(feature_cols[:2], 5), (feature_cols, 20)]
    predictions = predict_rates(samples.drop("evening"), "failed", first_day, levels)
    return predictions.selectExpr(*ROOM_DAY_KEYS, "failed", "rate AS risk")

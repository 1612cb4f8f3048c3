"""Forecast the row count of each site's daily log export."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.times import explode_date_range
from opsflow.scratch import materialize

# A site's weekly seasonality outweighs the global prior once it is based on about this many rows.
PRIOR_WEIGHT = 20


def forecast_volume(
    log: DataFrame, train_from: date, first_day: date, last_day: date
) -> DataFrame:
    """Return actual and predicted row counts per site and day from `first_day` to `last_day`.

    The prediction is the site's daily mean since `train_from` times a global weekday factor,
    adjusted for the site's own deviation on that weekday. Only rows before `first_day` are used
    for training.
    """
    counts = (
        log.filter(F.col("log_date").between(train_from, last_day))
        .groupBy("site_id", "log_date")
        .agg(F.count("*").alias("n_rows"))
    )
    is_history = F.col("log_date") <= first_day - timedelta(1)
    sites = (
        counts.groupBy("site_id")
        .agg(F.min("log_date").alias("log_date"))
        .filter(is_history)
    )
    daily_counts = materialize(
        sites.withColumn("log_date", explode_date_range(train_from, last_day))
        .join(counts, ["site_id", "log_date"], "left")
        .fillna(0, ["n_rows"])
        .withColumn("weekday", F.weekday("log_date"))
    )
    site_window = Window.partitionBy("site_id")
    weekday_stats = (
        daily_counts.filter(is_history)
        .groupBy("site_id", "weekday")
        .agg(F.sum("n_rows").alias("n_seen"), F.count("*").alias("n_days"))
        .withColumn(
            "level",
            F.sum("n_seen").over(site_window) / F.sum("n_days").over(site_window),
        )
    )
    # Cast to decimal for a deterministic sum; floating-point addition is order-dependent.
    factor = "double(avg(CAST(n_seen / n_days / level AS decimal(18, 9)))) AS factor"
    # Safe to broadcast: at most seven rows, one per weekday.
    factors = weekday_stats.groupBy("weekday").agg(F.expr(factor))
    deviation = (
        f"(n_seen + {PRIOR_WEIGHT}) / (level * factor * n_days + {PRIOR_WEIGHT})"
    )
    predictions = weekday_stats.join(F.broadcast(factors), "weekday").selectExpr(
        "site_id", "weekday", f"level * factor * {deviation} AS predicted_rows"
    )
    site_mean = F.avg(F.when(is_history, F.col("n_rows"))).over(site_window)
    return (
        daily_counts.join(predictions, ["site_id", "weekday"], "left")
        .withColumn("predicted_rows", F.coalesce("predicted_rows", site_mean))
        .filter(~is_history)
        .select("site_id", "log_date", "n_rows", "predicted_rows")
    )

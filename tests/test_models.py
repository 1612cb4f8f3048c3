"""Test that the models beat simple baselines on held-out data, without data leakage."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsflow.models import login_habits
from opsflow.models.column_roles import predict_column_roles
from opsflow.models.login_anomalies import FAILED_LOGIN, score_account_days
from opsflow.models.login_volume import forecast_volume
from opsflow.models.rooms import forecast_bookings, forecast_failures
from opsflow.operators.timetables import Timetables
from opsflow.plans import logins, rooms, timetables
from opsflow.plans.periods import ARCHIVE_END, ARCHIVE_START, FORECAST_START
from opsflow.plans.statements import build_statement
from opsflow.sources.tables import read_table, read_tables
from tests.support import assert_rows, make_frame, sql_rows


def assert_beats_the_base_rate(predictions_df, examples, by):
    base_rate = mean(label for _, day, _, label in examples if day < FORECAST_START)
    predictions = predictions_df.collect()
    assert sorted(row[:4] for row in predictions) == sorted(
        row for row in examples if row[1] >= FORECAST_START
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    brier_score = mean(
        (label - probability) ** 2 for *_, label, probability in predictions
    )
    assert brier_score <= (1 - by) * mean(
        (label - base_rate) ** 2 for *_, label, _ in predictions
    )


def test_volume_forecast_beats_site_mean(spark, sample_dir):
    counts = sql_rows(
        sample_dir, "SELECT site_id, log_date, count(*) FROM login_log GROUP BY ALL"
    )
    actual = {(site, day): n for site, day, n in counts}
    site_mean = defaultdict(float)
    for site, day, n in counts:
        site_mean[site] += n / 35 if day < FORECAST_START else 0
    predictions = logins.login_volume_forecast(spark, sample_dir).collect()
    assert len(predictions) == 7 * len(site_mean)
    assert all(row.n_rows == actual.get(row[:2], 0) for row in predictions)
    mae = mean(abs(row.n_rows - row.predicted_rows) for row in predictions)
    assert mae <= 0.85 * mean(
        abs(row.n_rows - site_mean[row.site_id]) for row in predictions
    )


def test_volume_forecast_has_no_holdout_leakage(spark, sample_dir):
    def predict(df):
        return forecast_volume(df, ARCHIVE_START, FORECAST_START, ARCHIVE_END).drop(
            "n_rows"
        )

    log_df = read_table(spark, sample_dir, "login_log")
    assert_rows(
        predict(log_df.filter(F.col("log_date") < FORECAST_START)),
        predict(log_df).collect(),
    )


def test_booking_forecast_beats_base_rate(spark, sample_dir):
    labels_sql = f"""SELECT site_id, day, room, n_bookings IS NOT NULL
                FROM site_days JOIN room_registry USING (site_id)
                LEFT JOIN (FROM ({build_statement("booked_rooms")}) WHERE source = 'ledger')
                    USING (site_id, day, room)
                WHERE ledger_ok AND NOT denied"""
    predictions_df = rooms.room_booking_forecast(spark, sample_dir)
    assert_beats_the_base_rate(predictions_df, sql_rows(sample_dir, labels_sql), by=0.2)


def test_booking_forecast_has_no_holdout_leakage(spark, sample_dir):
    def predict(df):
        planning_dfs = read_tables(spark, sample_dir, "site_days", "room_registry")
        return forecast_bookings(df, *planning_dfs, FORECAST_START).drop("booked")

    booked_df = rooms.booked_rooms(spark, sample_dir)
    assert_rows(
        predict(booked_df.filter(F.col("day") < FORECAST_START)),
        predict(booked_df).collect(),
    )


def test_failure_risk_beats_base_rate(spark, sample_dir):
    labels_sql = f"SELECT site_id, day, room, outcome != 'ok' FROM ({build_statement('power_off_outcomes')})"
    predictions_df = rooms.device_failure_risk(spark, sample_dir)
    assert_beats_the_base_rate(predictions_df, sql_rows(sample_dir, labels_sql), by=0.1)


@pytest.mark.parametrize("days_on", [0, 2])
def test_failure_risk_features_are_point_in_time_correct(spark, awkward_dir, days_on):
    forecast_start = date(2025, 3, 30)
    target_day = forecast_start + timedelta(days_on)
    *planning_dfs, acks_df = read_tables(
        spark, awkward_dir, "site_days", "room_registry", "command_acks"
    )
    is_training_label = f"day < '{forecast_start}' AND v = '0'"
    is_target_label = f"day = '{target_day}' AND v = '0'"
    known_acks_df = acks_df.filter(
        f"({is_training_label}) OR (acked_at < '{target_day} 21:00' AND NOT ({is_target_label}))"
    )

    def predict(df):
        risks_df = forecast_failures(*planning_dfs, df, forecast_start)
        return risks_df.filter(F.col("day") == target_day).drop("failed")

    assert (
        known_acks_df.count() < acks_df.count() and predict(known_acks_df).count() > 0
    )
    assert_rows(predict(known_acks_df), predict(acks_df).collect())


def test_habit_clusters_are_compact_and_ordered_by_peak_hour(spark, sample_dir):
    counts_sql = """SELECT site_id, user_name, hour(logged_at), count(DISTINCT log_id) FROM login_log
                 WHERE user_name IS NOT NULL AND logged_at IS NOT NULL GROUP BY ALL"""
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for site, user, hour, n in sql_rows(sample_dir, counts_sql):
        hourly_counts[site, user][hour] = n
    assignments = logins.login_habit_clusters(spark, sample_dir).collect()
    totals = {
        account: counts.sum()
        for account, counts in hourly_counts.items()
        if counts.sum() >= 10
    }
    assert {row[:2]: row.n_entries for row in assignments} == totals

    profiles = np.array([hourly_counts[row[:2]] / row.n_entries for row in assignments])
    labels = np.array([row.cluster_no for row in assignments])
    centroids = np.array([profiles[labels == n].mean(axis=0) for n in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.7 * total_sum_of_squares
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert all(np.diff(centroids.argmax(axis=1)) > 0)


def test_predicts_column_roles_without_headers(spark, sample_dir):
    columns_sql = f"""SELECT site_id, doc_id, col_no, role FROM ({build_statement("timetable_header_map")})
                  JOIN ({build_statement("timetable_rejects")}) USING (site_id, doc_id)
                  WHERE reason = 'missing_column'"""
    predictions_df = timetables.timetable_column_roles(spark, sample_dir)
    assert_rows(
        predictions_df.drop("predicted_role"), sql_rows(sample_dir, columns_sql)
    )
    labelled_rows = predictions_df.filter("known_role IS NOT NULL").collect()
    assert mean(row.known_role == row.predicted_role for row in labelled_rows) >= 0.85

    cells_df = Timetables(read_table(spark, sample_dir, "doc_rows")).cells()
    masked_predictions_df = predict_column_roles(
        cells_df.withColumn("role", F.expr("IF(reason IS NULL, role, NULL)"))
    )
    assert_rows(
        masked_predictions_df.drop("known_role"),
        predictions_df.drop("known_role").collect(),
    )


def test_flags_only_injected_anomalies(spark):
    # A month of synthetic logins for one user: (day, hour, terminal, action, entry count).
    baseline_days = [
        (day, 8 + day % 2, "own desk", "登录", 2 + day % 3) for day in range(1, 25)
    ]
    injected_days = [
        (25, 3, "strange desk", "登录", 3),
        (26, 9, "own desk", FAILED_LOGIN, 6),
        (27, 9, "own desk", "登录", 90),
        (28, 10, "next desk", "登录", 3),
    ]
    entries = [
        {
            "log_id": 1000 * day + n,
            "site_id": 1,
            "user_name": "clerk",
            "log_date": date(2025, 4, day),
            "logged_at": datetime(2025, 4, day, hour),
            "terminal": terminal,
            "action": action,
        }
        for day, hour, terminal, action, n_entries in baseline_days + injected_days
        for n in range(n_entries)
    ]
    scored_df = score_account_days(
        make_frame(spark, "login_log", entries + entries[:1] * 200)
    )
    assert scored_df.count() == 28
    anomalies_df = scored_df.filter("is_anomaly").select(F.day("day"), "reasons")
    assert_rows(
        anomalies_df,
        [(25, ["hours", "terminals"]), (26, ["failures"]), (27, ["volume"])],
    )


def test_repeated_attacks_do_not_mask_each_other(spark):
    # Synthetic brute-force login bursts against an otherwise inactive account.
    timestamps = [datetime(2025, 4, day) for day in (1, 2) for _ in range(40)]
    attempt = {"site_id": 1, "user_name": "clerk", "action": FAILED_LOGIN}
    entries = [
        {**attempt, "log_id": n, "log_date": timestamp.date(), "logged_at": timestamp}
        for n, timestamp in enumerate(timestamps)
    ]
    scored_df = score_account_days(make_frame(spark, "login_log", entries))
    assert_rows(scored_df.select("is_anomaly", "reasons"), [(True, ["failures"])] * 2)


def test_anomalies_are_rare_but_include_all_failure_bursts(spark, sample_dir):
    account_days = logins.login_anomalies(spark, sample_dir).collect()
    bursts = [day for day in account_days if day.n_failed >= max(20, day.n_entries / 2)]
    assert bursts and all(day.is_anomaly for day in bursts)
    assert mean(day.is_anomaly for day in account_days) < 0.01


@pytest.mark.parametrize(
    "query",
    [
        logins.login_volume_forecast,
        logins.login_habit_clusters,
        logins.login_anomalies,
        timetables.timetable_column_roles,
        rooms.room_booking_forecast,
        rooms.device_failure_risk,
    ],
)
def test_results_are_independent_of_partitioning(spark, configure, sample_dir, query):
    expected = sorted(query(spark, sample_dir).collect())
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert sorted(query(spark, sample_dir).collect()) == expected


@pytest.mark.parametrize(
    "query, column",
    [
        (logins.login_volume_forecast, "predicted_rows"),
        (logins.login_habit_clusters, "cluster_no"),
        (logins.login_anomalies, "score"),
        (timetables.timetable_column_roles, "predicted_role"),
    ],
)
def test_predictions_are_non_null_on_edge_cases(spark, awkward_dir, query, column):
    predictions = [row[column] for row in query(spark, awkward_dir).collect()]
    assert predictions and None not in predictions


def test_clustering_raises_if_not_converged(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(login_habits, "MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        logins.login_habit_clusters(spark, sample_dir)

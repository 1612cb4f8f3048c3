"""Test that sessions are independent of block boundaries and only split ones are reshuffled."""

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from opsflow.operators import logins
from opsflow.plans.logins import login_sessions
from opsflow.plans.statements import build_statement
from opsflow.scratch import materialize
from tests.support import assert_matches_sql, assert_rows, write_tables

NOON = datetime(2025, 5, 1, 12)


def make_logs_at_noon(spark, n_rows, user_name_expr):
    """Build synthetic log rows with one timestamp, materialized to prevent constant folding."""
    df = spark.range(n_rows).selectExpr(
        "id AS log_id",
        "1L AS site_id",
        f"{user_name_expr} AS user_name",
        f"TIMESTAMP_NTZ '{NOON}' AS logged_at",
        "string(id % 7) AS terminal",
    )
    return materialize(df)


def record_inputs(monkeypatch, operator_name):
    """Spy on an operator and return a list that captures the input DataFrame of each call."""
    inputs = []
    operator = getattr(logins, operator_name)

    def spy(df, *args):
        inputs.append(df)
        return operator(df, *args)

    monkeypatch.setattr(logins, operator_name, spy)
    return inputs


def test_single_block_sessions_skip_join(spark, monkeypatch):
    join_inputs = record_inputs(monkeypatch, "skew_join")
    assert (
        logins.sessionize(make_logs_at_noon(spark, 10_000, "string(id div 2)")).count()
        == 5000
    )
    assert join_inputs[0].count() < 500


def test_single_account_burst_does_not_skew_partitions(spark, monkeypatch):
    label_runs_inputs = record_inputs(monkeypatch, "label_runs")
    sessions_df = logins.sessionize(make_logs_at_noon(spark, 10_000, "'ann'"))
    assert_rows(sessions_df, [(1, "ann", NOON, NOON, 10_000, 7)])
    for df in label_runs_inputs:
        assert (
            max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())
            < 2000
        )


def test_handles_nulls_duplicates_and_ties_at_block_boundaries(spark, tmp_path):
    # Synthetic rows on and around time bucket boundaries near midnight, with duplicate and null IDs.
    rng, log_rows = Random(0), []
    for _ in range(8000):
        midnight = rng.choice([datetime(1970, 1, 1), datetime(2025, 3, 30)])
        offset = timedelta(
            minutes=30 * rng.randint(-4, 4), microseconds=rng.randint(-1, 1)
        )
        row = {
            "log_id": rng.choice([None, *range(5)]),
            "site_id": rng.choice([None, 1, 1, 1, 2]),
            "user_name": rng.choice([None, "", *["busy"] * 50, *map(str, range(200))]),
            "logged_at": midnight + offset if rng.random() < 0.95 else None,
            "terminal": rng.choice([None, "", "a", "b"]),
        }
        log_rows += [row] * rng.randint(1, 2)
    data_dir = write_tables(tmp_path, login_log=log_rows)
    expected_sql = (
        f"SELECT * FROM ({build_statement('login_sessions')}) WHERE site_id IS NOT NULL"
    )
    assert (
        assert_matches_sql(login_sessions(spark, data_dir), data_dir, expected_sql)
        > 1000
    )


def test_empty_log_has_no_sessions(spark, empty_dir):
    assert_rows(login_sessions(spark, empty_dir), [])

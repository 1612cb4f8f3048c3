"""Check that sketch-based queries stay within their error bounds."""

import pytest

from opsflow.operators.login_sketches import (
    build_daily_sketches,
    estimate_window_users,
    find_heavy_hitters,
)
from opsflow.plans import comments, logins, rooms
from opsflow.plans.statements import build_statement
from tests.support import sql_rows


def assert_user_counts_close(df, exact_rows):
    actual = {key: values for key, *values in df.collect()}
    assert actual == {
        key: [n_rows, pytest.approx(n_users, rel=0.05, abs=min(2, n_users))]
        for key, n_rows, n_users in exact_rows
    }


def assert_heavy_hitters(df, exact_counts):
    total = sum(exact_counts.values())
    actual = df.collect()
    assert {row.user_name for row in actual} >= {
        u for u, n in exact_counts.items() if n >= total / 1000
    }
    for user, estimate, n_total in actual:
        assert n_total == total
        assert abs(estimate - exact_counts[user]) <= total / 2000 <= exact_counts[user]


def test_window_user_counts_within_error_bounds(spark, data_dir):
    exact_sql = """SELECT run_date, count(*), count(DISTINCT user_name)
               FROM (SELECT *, log_date + unnest(range(1, 11))::INTEGER AS run_date FROM login_log)
               GROUP BY ALL"""
    assert_user_counts_close(
        logins.login_users_approx(spark, data_dir), sql_rows(data_dir, exact_sql)
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    log_df = spark.range(500_000).selectExpr(
        "DATE '2025-04-01' AS log_date", "string(id) user_name"
    )
    sketches_df = build_daily_sketches(log_df)
    assert len(sketches_df.first().users) < 20_000
    assert estimate_window_users(sketches_df).first().approx_users == pytest.approx(
        500_000, rel=0.05
    )


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_sql = "SELECT user_name, count(*) FROM login_log WHERE user_name IS NOT NULL GROUP BY ALL"
    exact_counts = dict(sql_rows(data_dir, exact_sql))
    assert_heavy_hitters(logins.login_heavy_users_approx(spark, data_dir), exact_counts)


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = """CASE WHEN id % 1000 < 30 THEN 'just in ' || id % 1000
                   WHEN id % 2001 = 100 THEN 'just out' ELSE string(id) END AS user_name"""
    log_df = spark.range(0, 1_000_000, numPartitions=16).selectExpr(user_expr)
    repeated_counts = dict(
        log_df.groupBy("user_name").count().filter("count > 1").collect()
    )
    singleton_counts = dict.fromkeys(
        range(1_000_000 - sum(repeated_counts.values())), 1
    )
    assert_heavy_hitters(find_heavy_hitters(log_df), repeated_counts | singleton_counts)


def test_commenter_reach_within_error_bounds(spark, data_dir):
    exact_sql = f"""SELECT video_id, count(*), count(DISTINCT user_name)
                FROM ({build_statement("comment_posts")}) GROUP BY ROLLUP (video_id)"""
    result_df = comments.commenter_reach_approx(spark, data_dir)
    assert_user_counts_close(result_df, sql_rows(data_dir, exact_sql))


def test_delay_quantiles_within_error_bounds(spark, data_dir):
    exact_sql = """SELECT site_id, v,
                      list(epoch_us(acked_at) - epoch_us(day + to_hours(if(v = '1', 7, 22))))
               FROM (SELECT DISTINCT * FROM command_acks WHERE ok AND v IN ('0', '1'))
               GROUP BY ALL"""
    delays_by_key = {
        (site, v): sorted(delays_us)
        for site, v, delays_us in sql_rows(data_dir, exact_sql)
    }
    actual = rooms.ack_delay_quantiles_approx(spark, data_dir).collect()
    assert {row[:2]: row.n_acks for row in actual} == {
        key: len(d) for key, d in delays_by_key.items()
    }
    for site, v, n_acks, *estimates in actual:
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates):
            ranks = [
                n
                for n, d in enumerate(delays_by_key[site, v], 1)
                if d == round(estimate * 1e6)
            ]
            assert (
                min(abs(rank - quantile * n_acks) for rank in ranks)
                <= 0.01 * n_acks + 1
            )

"""Test that distributed ordering operators match sequential results for any block size."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from opsflow.operators.ordering import (
    NearestNonNull,
    PrefixSum,
    label_runs,
    number_rows,
    prefix_scan,
)
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
keyed_values = st.lists(
    st.tuples(st.sampled_from("aaab"), st.none() | st.integers(-9, 9)),
    min_size=12,
    max_size=60,
)


@few_examples
@given(values=keyed_values, block_size=st.sampled_from([None, 1, 7]))
def test_prefix_scan_matches_sequential_scan(spark, values, block_size):
    rows = [(key, index, value) for index, (key, value) in enumerate(values)]
    actual_df = prefix_scan(
        spark.createDataFrame(rows[::-1], "key string, at bigint, value bigint"),
        ["key"],
        ["at"],
        block=F.expr(f"at div {block_size}") if block_size else None,
        total=PrefixSum(F.col("value")),
        previous=NearestNonNull(F.col("value")),
        following=NearestNonNull(F.col("value"), later=True),
    )
    expected = []
    for key, index, value in rows:
        preceding = [v for k, _, v in rows[:index] if k == key and v is not None]
        following = [v for k, _, v in rows[index + 1 :] if k == key and v is not None]
        expected.append(
            (
                key,
                index,
                value,
                sum(preceding),
                [None, *preceding][-1],
                [*following, None][0],
            )
        )
    assert_rows(actual_df, expected)


@pytest.mark.parametrize("n_rows", [0, 1, 500])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_number_rows(spark, n_rows, keys):
    df = spark.range(n_rows).selectExpr(
        "greatest(id % 10, 7) AS key", "id % 3 AS score", "id"
    )
    partition_by = "PARTITION BY key" if keys else ""
    expected_df = df.selectExpr(
        "*", f"row_number() OVER ({partition_by} ORDER BY score DESC, id)"
    )
    assert_rows(
        number_rows(df, keys, [F.desc("score"), "id"], "n"), expected_df.collect()
    )


@pytest.mark.parametrize(
    "max_gap, run_starts",
    [(-1, [0, 0, 0, 10, 13]), (0, [0, 0, 0, 0, 13]), (1, [0] * 5)],
)
def test_label_runs(spark, max_gap, run_starts):
    intervals = [("a", 0, 10), ("a", 1, 2), ("a", 5, 6), ("a", 10, 12), ("a", 13, 14)]
    actual_df = label_runs(
        spark.createDataFrame(intervals, ["key", "start", "end"]), ["key"], max_gap
    )
    assert_rows(
        actual_df,
        [(*interval, start) for interval, start in zip(intervals, run_starts)],
    )

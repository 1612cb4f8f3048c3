"""Tests for incremental login counts: shuffles, nulls, duplicates and replayed batches."""

from datetime import date, timedelta

import pytest

from opsflow.sinks import changes
from opsflow.sinks.changes import KeyedTable, Keys
from opsflow.streaming.logins import DailyLoginCounts
from tests.samples import NOON
from tests.support import assert_rows, get_final_plan, make_frame

MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)
LATER = NOON + timedelta(hours=1)


def log_entry(log_id, **overrides):
    # Build a synthetic log row.
    defaults = {"site_id": 1, "log_date": MAY_1, "user_name": "ann", "landed_at": NOON}
    return {**defaults, "log_id": log_id, **overrides}


@pytest.fixture
def job(spark, tmp_path):
    return DailyLoginCounts(spark, str(tmp_path))


def test_recount_joins_prior_entries_for_affected_days_only_and_shuffles_them_once(
    spark, job, configure, monkeypatch
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    job.apply(
        make_frame(spark, job.source, [log_entry(1), log_entry(2, log_date=MAY_2)]), 0
    )
    assert "Join" not in get_final_plan(job.result())

    plans = []
    monkeypatch.setattr(
        job.counts, "replace", lambda rows, keys: plans.append(get_final_plan(rows))
    )
    job.apply(make_frame(spark, job.source, [log_entry(3, log_date=MAY_2)]), 1)
    [plan] = plans
    [history_scan] = [line for line in plan.splitlines() if "changes=0-0" in line]
    assert (
        "EqualTo(log_date,2025-05-02)" in history_scan
        and "changes=1-1" not in history_scan
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_handles_nulls_and_duplicates_within_and_across_batches(
    spark, job, monkeypatch
):
    monkeypatch.setattr(changes, "FOLDED_AT_ONCE", 2)
    null_key_rows = [log_entry(9, **{key: None}) for key in job.keys]
    batch_0 = [
        log_entry(1),
        log_entry(1),
        log_entry(1, landed_at=LATER),
        log_entry(None),
        *null_key_rows,
    ]
    batch_1 = [
        log_entry(1),
        log_entry(1, user_name="bob"),
        log_entry(None, user_name="", landed_at=None),
    ]
    for batch_id, rows in [
        (0, batch_0),
        (1, batch_1),
        (0, [*batch_0, log_entry(2)]),
        (2, []),
    ]:
        job.apply(make_frame(spark, job.source, rows), batch_id)
    expected = [("ann", 6, 2, LATER), ("bob", 1, 1, NOON), ("", 1, 0, None)]
    assert_rows(job.result(), [(1, MAY_1, *row) for row in expected])


def test_table_written_with_tombstones_accepts_upserts_without_them(spark, tmp_path):
    for has_unique_keys, rows in [(False, [(1, 1), (2, 2)]), (True, [(2, None)])]:
        table = KeyedTable(
            spark, str(tmp_path), "key int, value int", ["key"], has_unique_keys
        )
        df = spark.createDataFrame(rows, "key int, value int")
        table.replace(df, Keys.of(["key"], df))
    assert_rows(table.read(), [(1, 1), (2, None)])

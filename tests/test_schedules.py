"""Tests for selecting the latest schedule workbooks without shuffling their binary content."""

from opsflow.operators import schedules
from opsflow.plans.rooms import schedule_locations
from tests import brute_force
from tests.support import assert_rows, get_final_plan, table_rows


def test_superseded_files_over_broadcast_limit_are_filtered_after_decoding(
    spark, sample_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(schedules, "MAX_BROADCAST_PATHS", 1)
    actual_df = schedule_locations(spark, sample_dir)
    expected = brute_force.day_schedules(table_rows(sample_dir, "schedule_files"))
    assert_rows(actual_df, [(*key, *schedule) for key, schedule in expected.items()])
    plan = get_final_plan(actual_df)
    assert plan.rindex("LeftSemi") < plan.index("MapInArrow")

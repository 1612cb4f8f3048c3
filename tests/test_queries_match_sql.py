"""Test that each query expressible in SQL returns the same rows as its reference statement."""

import pytest

from opsflow.plans import comments, logins, rooms, timetables
from opsflow.plans.statements import build_statement
from tests.support import assert_matches_sql

SAME_NAME_QUERIES = [
    logins.login_ranking,
    logins.login_totals,
    logins.login_report_backfill,
    logins.login_sessions,
    logins.login_user_turnover,
    logins.login_name_variants,
    logins.login_log_faults,
    timetables.timetable_stitch,
    timetables.timetable_header_map,
    timetables.timetable_rejects,
    timetables.timetable_dates,
    timetables.timetable_times,
    timetables.timetable_quality,
    timetables.timetable_unknown_headers,
    timetables.timetable_clashes,
    timetables.timetable_clash_groups,
    timetables.teacher_workload,
    timetables.timetable_ledger_gaps,
    comments.video_resolve,
    comments.comment_page_check,
    comments.comment_page_walk,
    comments.comment_roots,
    comments.comment_replies,
    comments.comment_threads,
    comments.comment_totals,
    comments.comment_reply_shortfall,
    comments.comment_top_liked,
    comments.comment_daily_activity,
    comments.comment_undated_posts,
    comments.commenter_activity,
    rooms.booked_rooms,
    rooms.room_sets,
    rooms.room_commands,
    rooms.command_outcomes,
    rooms.room_reconcile,
    rooms.room_registry_check,
    rooms.room_location_audit,
    rooms.room_utilisation,
    rooms.room_late_changes,
    rooms.room_powered_spans,
    rooms.room_wasted_power,
    rooms.room_unplanned_switches,
    rooms.device_failure_streaks,
    rooms.site_daily_overview,
]
SQL_NAME_BY_QUERY = {
    **{query: query.__name__ for query in SAME_NAME_QUERIES},
    logins.login_counts_upsert: "daily_login_counts",
    logins.stream_login_hourly: "hourly_login_counts",
    timetables.timetable_normalize: "clean_timetable",
    timetables.timetable_workbook_export: "timetable_workbook_rows",
    comments.comment_export_job: "comment_export",
    comments.comment_csv_append: "comment_csv_records",
    comments.comment_latest_upsert: "latest_comments",
    comments.stream_comment_export: "comment_export_with_totals",
    rooms.room_power_off_job: "power_off_outcomes",
    rooms.booking_upsert: "current_bookings",
    rooms.stream_room_plan: "room_commands",
    rooms.stream_room_alerts: "open_room_alerts",
    rooms.stream_room_operations: "commands_with_outcomes",
    rooms.stream_device_state: "device_states",
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_NAME_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    n_rows = assert_matches_sql(
        query(spark, sample_dir), sample_dir, build_statement(SQL_NAME_BY_QUERY[query])
    )
    assert n_rows > 0


@parametrize_queries
def test_matches_sql_on_edge_cases(spark, as_if_large, awkward_dir, query):
    sql = build_statement(SQL_NAME_BY_QUERY[query])
    assert assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql) > 0

"""Boundary tests for named queries, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from opsflow.plans import comments, logins, rooms, timetables
from tests.samples import HEADER, comment, doc_rows, fetch_record, lesson, lookup
from tests.support import assert_rows, write_tables

TICK = timedelta(microseconds=1)


def may(day, hour=None, minute=0):
    return date(2025, 5, day) if hour is None else datetime(2025, 5, day, hour, minute)


def log_entry(log_id, user_name, log_date=may(1), **extra_fields):
    return {
        "log_id": log_id,
        "site_id": 1,
        "user_name": user_name,
        "log_date": log_date,
        **extra_fields,
    }


def days(*day_numbers, unreadable=()):
    return [
        {
            "site_id": 1,
            "day": may(n),
            "published_ok": True,
            "ledger_ok": n not in unreadable,
        }
        for n in day_numbers
    ]


def registry(*room_numbers, denied=()):
    return [
        {"site_id": 1, "room": n, "address": f"panel-{n}", "denied": n in denied}
        for n in room_numbers
    ]


def ledger(*rows):
    """Build ledger bookings from (day, row_no, location[, landed_at]) tuples."""
    return [
        {
            "booking_id": n,
            "site_id": 1,
            "source": "ledger",
            "day": may(day),
            "row_no": row_no,
        }
        | {"location": location, "landed_at": landed_at[0] if landed_at else may(1, 0)}
        for n, (day, row_no, location, *landed_at) in enumerate(rows)
    ]


def acks(*rows):
    """Build acknowledgements of same-day commands from (room, v, ok, acked_at) tuples."""
    return [
        {
            "ack_id": n,
            "site_id": 1,
            "day": acked_at.date(),
            "room": room,
            "v": v,
            "ok": ok,
            "acked_at": acked_at,
        }
        for n, (room, v, ok, acked_at) in enumerate(rows)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables)).drop(
        "site_id"
    )


def test_gap_of_exactly_thirty_minutes_continues_session(run):
    timestamps = [may(1, 23, 45), may(2, 0, 15), may(2, 0, 45) + TICK, None]
    log = [
        log_entry(n, "ann", logged_at=ts, terminal=f"t{n}")
        for n, ts in enumerate(timestamps)
    ]
    expected = [
        ("ann", timestamps[0], timestamps[1], 2, 2),
        ("ann", timestamps[2], timestamps[2], 1, 1),
    ]
    assert_rows(run(logins.login_sessions, login_log=log + log[:1]), expected)


def test_backfill_includes_log_date_in_next_ten_reports(run):
    log = [
        log_entry(1, "bob"),
        log_entry(2, "ann", may(10)),
        log_entry(3, None, may(11)),
    ]
    result_df = run(logins.login_report_backfill, login_log=log)
    expected = [(may(n), 1, 1, "bob", 1) for n in range(2, 11)] + [
        (may(11), 2, 2, "ann", 1)
    ]
    expected += [(may(n), 2, 1, "ann", 1) for n in range(12, 21)] + [
        (may(21), 1, 0, None, None)
    ]
    assert_rows(result_df, expected)


def test_most_frequent_name_variant_is_canonical(run):
    log = [
        log_entry(n, name)
        for n, name in enumerate(["ann", "ann", "Ａｎｎ", "a nn", "anna", None])
    ]
    expected = [("Ａｎｎ", 1, "ann", 4), ("a nn", 1, "ann", 4)]
    assert_rows(run(logins.login_name_variants, login_log=log), expected)


def test_entry_is_late_from_second_midnight_after_log_date(run):
    on_time = log_entry(
        1, "ann", landed_at=may(3, 0) - TICK, logged_at=may(3, 0) - TICK
    )
    log = [
        on_time,
        on_time,
        log_entry(2, None, landed_at=may(3, 0), logged_at=may(3, 0)),
        log_entry(3, "bob"),
    ]
    assert_rows(
        run(logins.login_log_faults, login_log=log), [(may(1), 3, 1, 1, 1, 1, 1)]
    )


def test_busy_time_merges_overlapping_lessons(run):
    time_ranges = ["9:00-10:00", "9:30-10:30", "10:30-11:00", "12:00-12:00"]
    rows = doc_rows("a", [HEADER, *map(lesson, time_ranges), lesson("no day", "5月")])
    rows += doc_rows("b", [HEADER, lesson("9:10-9:20", title="")])
    assert_rows(
        run(timetables.teacher_workload, doc_rows=rows),
        [("甲", may(1), 4, 1, 2, 160, 120)],
    )


def test_ledger_gaps_are_reported_only_for_readable_ledgers(run):
    lessons = [lesson("课", f"5月{day}日") for day in (1, 2, 3, 4)] + [
        lesson("8:00-8:30", "5月2日")
    ]
    result_df = run(
        timetables.timetable_ledger_gaps,
        doc_rows=doc_rows("a", [HEADER, *lessons]),
        site_days=days(1, 2, 3, unreadable=[3]),
        bookings=ledger((1, 1, "0302")),
    )
    assert_rows(result_df, [(may(2), 302, 2, 1, may(2, 8))])


def test_booking_exactly_at_cutoff_is_not_late(run):
    cutoff = may(1, 7)
    bookings = ledger(
        (1, 1, "1", cutoff),
        (1, 2, "2"),
        (1, 2, "3", cutoff + TICK),
        (1, 3, "4", may(1, 8)),
    )
    result_df = run(
        rooms.room_late_changes,
        bookings=bookings,
        site_days=days(1),
        room_registry=registry(1, 2, 3, 4, denied=[4]),
    )
    assert_rows(result_df, [(may(1), 2, "needless"), (may(1), 3, "missed")])


def test_utilisation_counts_only_readable_days(run):
    result_df = run(
        rooms.room_utilisation,
        bookings=ledger(
            (1, 1, "1"), (1, 2, "1"), (3, 1, "1"), (2, 1, "9"), (4, 1, "8")
        ),
        site_days=days(1, 2, 3, unreadable=[3]),
        room_registry=registry(1, 2, denied=[2]),
    )
    expected = [
        (1, "auto", 2, 1, 0.5, may(1)),
        (2, "denied", 2, 0, 0.0, None),
        (9, "unregistered", 2, 1, 0.5, may(2)),
    ]
    assert_rows(result_df, expected)


def test_success_or_unplanned_day_ends_failure_streak(run):
    result_df = run(
        rooms.device_failure_streaks,
        site_days=days(1, 2, 3, 4, 6, 7),
        room_registry=registry(1),
        command_acks=acks((1, "0", False, may(1, 22)), (1, "0", True, may(3, 22))),
    )
    assert_rows(result_df, [(1, may(1), may(2), 2, 1), (1, may(6), may(7), 2, 2)])


def test_daytime_power_is_wasted_only_when_ledger_shows_no_booking(run):
    """Room 1 stays on across four days: booked, unbooked, unreadable ledger and no ledger."""
    result_df = run(
        rooms.room_wasted_power,
        command_acks=acks(
            (1, "1", True, may(1, 6)),
            (2, "1", True, may(1, 7)),
            (2, "0", True, may(1, 22)),
            (3, "1", True, may(6, 7)),
        ),
        bookings=ledger((1, 1, "1"), (1, 2, "2"), (3, 1, "1")),
        site_days=days(1, 2, 3, unreadable=[3]),
    )
    expected_hours = [
        (1, 1, True, 18, 3),
        (2, 1, False, 24, 24),
        (3, 1, None, 24, 9),
        (4, 1, None, 24, 9),
    ]
    expected = [
        (may(day), room, booked, powered * 3600, wasted * 3600, room == 1)
        for day, room, booked, powered, wasted in [*expected_hours, (1, 2, True, 15, 0)]
    ]
    assert_rows(result_df, expected)


def test_unplanned_switch_requires_planned_day_and_successful_ack(run):
    ack_rows = [
        (1, "1", True, may(1, 7)),
        (2, "1", True, may(1, 9)),
        (2, "1", True, may(1, 8)),
    ]
    ack_rows += [
        (2, "0", True, may(1, 22)),
        (3, "1", False, may(1, 7)),
        (2, "1", True, may(2, 7)),
    ]
    result_df = run(
        rooms.room_unplanned_switches,
        command_acks=acks(*ack_rows) * 2,
        bookings=ledger((1, 1, "1")),
        site_days=days(1),
        room_registry=registry(1, 2, 3),
    )
    assert_rows(result_df, [(may(1), 2, "1", 2, may(1, 8))])


def test_late_arriving_success_resets_only_earlier_failures(run):
    ack_rows = [
        (1, "0", False, may(1, 8)),
        (1, "0", None, may(1, 9)),
        (1, "1", True, may(1, 8)),
    ]
    ack_rows += [
        (1, "0", False, may(1, 8)),
        (2, "1", False, may(1, 7)),
        (3, "7", True, may(1, 7)),
    ]
    result_df = run(rooms.stream_device_state, command_acks=acks(*ack_rows))
    assert_rows(result_df, [(1, True, 2, may(1, 9)), (2, None, 1, may(1, 7))])


def test_reply_shortfall_classifies_causes(run):
    declared_counts = {1: 3, 2: 3, 3: 21, 4: 20, 5: 20, 6: 1}
    bodies = {
        2: "cut {",
        3: [comment(0)] * 21,
        4: [comment(0)] * 20,
        5: [comment(0)] * 19,
        6: [],
    }
    root_comments = [
        comment(rpid, count=count) for rpid, count in declared_counts.items()
    ]
    result_df = run(
        comments.comment_reply_shortfall,
        comment_pages=[fetch_record(1, root_comments, video_id=1, page_no=1)],
        reply_pages=[
            fetch_record(n, body, video_id=1, root_rpid=n, page_no=1)
            for n, body in bodies.items()
        ],
    )
    expected = [
        (1, 3, "absent"),
        (2, 3, "failed"),
        (3, 1, "limit"),
        (5, 1, "fewer"),
        (6, 1, "fewer"),
    ]
    assert_rows(result_df.select("rpid", "n_missing", "cause"), expected)


def test_posts_without_valid_timestamp_are_counted_and_exported(run):
    timestamps = [None, 253_402_300_799, 253_402_300_800]
    root_comments = [comment(n, ctime=ts, count=1) for n, ts in enumerate(timestamps)]
    tables = {
        "video_lookups": [lookup(1)],
        "comment_pages": [fetch_record(1, root_comments, video_id=1, page_no=1)],
        "reply_pages": [
            fetch_record(
                1, [comment(0, ctime=-(2**62))], video_id=1, root_rpid=1, page_no=1
            )
        ],
    }
    assert_rows(run(comments.comment_undated_posts, **tables), [(1, 2, 1)])
    exported_df = run(comments.stream_reply_export, **tables).select(
        "time_text", "replies"
    )
    reply = ("ann", "hello", 0, None)
    assert_rows(exported_df, [(None, []), ("9999-12-31 23:59:59", [reply]), (None, [])])

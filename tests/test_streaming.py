"""Incremental jobs match the batch result despite out-of-order data, duplicates and restarts."""

import os
from datetime import date, datetime
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from opsflow.plans.statements import build_statement
from opsflow.sinks import changes
from opsflow.sinks.changes import ChangeLog, KeyedTable, Keys
from opsflow.sources.tables import stream_parquet, get_table_paths
from opsflow.streaming.comments import CommentExport, LatestComments, ThreadExport
from opsflow.streaming.files import gather_files
from opsflow.streaming.logins import DailyLoginCounts, HourlyLogins, LogIngest
from opsflow.streaming.rooms import (
    CurrentBookings,
    DeviceStates,
    RoomAlerts,
    RoomOperations,
    RoomPlan,
)
from opsflow.streaming.runner import (
    start_stream,
    start_file_stream,
    split_by_arrival,
    stream_tables,
)
from opsflow.streaming.timetables import CurrentTimetables
from tests.samples import (
    NOON,
    comment,
    fetch_record,
    landed_file,
    lookup,
    one_sheet,
    timetable,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    make_frame,
    table_rows,
    write_tables,
)

PLANNING_TABLES = ["site_days", "room_registry"]
MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)


def fail_before_checkpoint(job):
    """Make the stream fail after a batch is written but before the checkpoint records it."""
    original_apply = job.apply

    def apply_and_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    job.apply = apply_and_fail
    return job


@pytest.mark.parametrize(
    "job_type, side_inputs, sql",
    [
        (DailyLoginCounts, [], "daily_login_counts"),
        (HourlyLogins, [], "hourly_login_counts"),
        (CommentExport, ["video_lookups", "reply_pages"], "comment_export_with_totals"),
        (LatestComments, [], "latest_comments"),
        (CurrentBookings, [], "current_bookings"),
        (RoomPlan, PLANNING_TABLES, "room_commands"),
        (RoomAlerts, PLANNING_TABLES, "open_room_alerts"),
        (DeviceStates, [], "device_states"),
    ],
)
def test_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, job_type, side_inputs, sql
):
    input_dir = str(tmp_path / "inbox")
    rows = table_rows(awkward_dir, job_type.source)
    Random(0).shuffle(rows)

    def create_job():
        return job_type(
            spark, str(tmp_path / "out"), *get_table_paths(awkward_dir, *side_inputs)
        )

    def ingest_rows(batch_rows, job):
        make_frame(spark, job.source, batch_rows).write.mode("append").parquet(
            input_dir
        )
        start_stream(
            job, stream_parquet(spark, input_dir, job.source)
        ).awaitTermination()
        return job

    ingest_rows(rows[::3], create_job())
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        ingest_rows(rows[1::3], fail_before_checkpoint(create_job()))
    job = ingest_rows(rows[2::3], create_job())
    assert_matches_sql(job.result(), awkward_dir, build_statement(sql))
    if job_type is RoomPlan:
        assert_matches_sql(
            job.reconciliation.read(), awkward_dir, build_statement("room_reconcile")
        )
    if job_type is CommentExport:
        assert_matches_sql(
            job.totals.read(), awkward_dir, build_statement("comment_totals")
        )


@pytest.mark.parametrize(
    "job_type, tables",
    [
        (
            ThreadExport,
            {"export": "comment_export_with_totals", "totals": "comment_totals"},
        ),
        (
            RoomOperations,
            {
                "commands": "commands_with_outcomes",
                "reconciliation": "room_reconcile",
                "alerts": "open_room_alerts",
            },
        ),
    ],
)
def test_multi_source_job_matches_batch_after_out_of_order_input_and_crash(
    spark, awkward_dir, tmp_path, job_type, tables
):
    input_dirs = {table: str(tmp_path / table) for table in job_type.sources}

    def ingest_split(split_index, job):
        for table, input_dir in input_dirs.items():
            rows = table_rows(awkward_dir, table)
            Random(0).shuffle(rows)
            make_frame(spark, table, rows[split_index::3]).write.mode("append").parquet(
                input_dir
            )
        start_stream(job, stream_tables(spark, input_dirs)).awaitTermination()
        return job

    output_dir = str(tmp_path / "out")
    ingest_split(0, job_type(spark, output_dir))
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        ingest_split(1, fail_before_checkpoint(job_type(spark, output_dir)))
    job = ingest_split(2, job_type(spark, output_dir))
    for table, sql in tables.items():
        assert_matches_sql(
            getattr(job, table).read(), awkward_dir, build_statement(sql)
        )


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    job = HourlyLogins(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    for log_id in (1, 2):
        existing_files = set(input_dir.glob("*.parquet"))
        row = {"log_id": log_id, "site_id": 1, "logged_at": NOON}
        make_frame(spark, "login_log", [row]).write.mode("append").parquet(
            str(input_dir)
        )
        for late_file in (
            set(input_dir.glob("*.parquet")) - existing_files if existing_files else []
        ):
            os.utime(late_file, (1000, 1000))
        start_stream(
            job, stream_parquet(spark, str(input_dir), job.source)
        ).awaitTermination()
    assert_rows(job.result().select("n_logins"), [(2,)])


def test_ingests_log_files_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "site-3"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    (input_dir / "a.xlsx").write_bytes(one_sheet(["user"], ["ann"], ["ann"]))
    (input_dir / "b.xlsx").write_bytes(b"<html>")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        failing_job = fail_before_checkpoint(LogIngest(spark, output_dir))
        start_file_stream(failing_job, {"logs": str(input_dir)}).awaitTermination()
    for name in ("_c.xlsx", ".d.xlsx"):
        (input_dir / name).write_bytes(one_sheet(["user"], ["bob"]))
        os.utime(input_dir / name, (1000, 1000))
        (input_dir / "nothing.xlsx").touch()
        job = LogIngest(spark, output_dir)
        start_file_stream(job, {"logs": str(input_dir)}).awaitTermination()
    assert_rows(job.result(), [(3, 3, 0, 2, 0, 0, 4)])


def test_gather_files_preserves_paths_and_content(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in ("logs", "plans")}
    files = {
        "_a/.b/~$c.xlsx": b"",
        "100% [x]*: 班\n.docx": b"\0\xff",
        "d.XLSX": b"\0\xff",
    }
    for path, content in files.items():
        for name in folders:
            (tmp_path / name / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / name / path).write_bytes(content)
        listing_df = gather_files(spark, folders, str(tmp_path / "out"))
    stored_df = spark.read.parquet(str(tmp_path / "out/files")).select(
        "folder", "path", "content"
    )
    assert_rows(
        stored_df, [(name, *file) for name in folders for file in files.items()]
    )
    assert_rows(
        listing_df.select("kind", "n_bytes"),
        [("workbook", 0), ("document", 2), ("other", 2)] * 2,
    )


def test_only_newer_valid_upload_replaces_timetable(spark, tmp_path):
    def upload(batch_id, day, content):
        file = landed_file(
            f"{day}/plan.docx", content, modified_at=datetime(2025, 5, day)
        )
        job = CurrentTimetables(spark, str(tmp_path))
        job.apply(make_frame(spark, "timetable_files", [file]), batch_id)
        return job

    upload(0, 2, timetable("a", "b", "c"))
    upload(1, 3, timetable("shorter"))
    upload(1, 3, timetable("shorter"))
    upload(2, 1, timetable("older", "longer"))
    job = upload(3, 4, b"broken")
    assert_rows(
        job.result().select("path", "seq", "course_name"),
        [("3/plan.docx", 1, "shorter")],
    )
    assert_rows(
        job.rejects.read().select("path", "reason"), [("4/plan.docx", "unreadable")]
    )


def test_export_adds_and_removes_pages_based_on_latest_fetch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, video_lookups=[lookup(video_id) for video_id in range(1, 6)]
    )
    input_paths = get_table_paths(data_dir, "video_lookups", "reply_pages")
    job = CommentExport(spark, str(tmp_path / "out"), *input_paths)

    def apply_fetch_and_get_pages(fetch_id, page_no, http_status=200):
        page = fetch_record(
            fetch_id, [comment(page_no)], http_status, video_id=1, page_no=page_no
        )
        job.apply(make_frame(spark, "comment_pages", [page]), fetch_id)
        return sorted(row.page_no for row in job.result().collect())

    assert apply_fetch_and_get_pages(1, page_no=2) == []
    assert apply_fetch_and_get_pages(2, page_no=1) == [1, 2]
    assert apply_fetch_and_get_pages(4, page_no=1, http_status=500) == []
    assert apply_fetch_and_get_pages(3, page_no=1) == []
    expected_reasons = [
        (1, "http_error"),
        *((video_id, "absent") for video_id in range(2, 6)),
    ]
    assert_rows(job.totals.read().select("video_id", "stop_reason"), expected_reasons)


def test_booking_correction_retracts_alert_and_on_command(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        room_registry=[
            {"site_id": 1, "room": 302, "address": "panel", "denied": False}
        ],
        site_days=[
            {"site_id": 1, "day": day, "published_ok": day == MAY_1, "ledger_ok": True}
            for day in (MAY_1, MAY_2)
        ],
    )
    plan_job = RoomPlan(
        spark, str(tmp_path / "plan"), *get_table_paths(data_dir, *PLANNING_TABLES)
    )
    alerts_job = RoomAlerts(
        spark, str(tmp_path / "alerts"), *get_table_paths(data_dir, *PLANNING_TABLES)
    )

    def upsert_booking(booking_id, location):
        base_row = {
            "site_id": 1,
            "day": MAY_1,
            "source": "ledger",
            "row_no": 1,
            "landed_at": NOON,
        }
        booking_row = {**base_row, "booking_id": booking_id, "location": location}
        for job in (plan_job, alerts_job):
            job.apply(make_frame(spark, "bookings", [booking_row]), booking_id)

    off_commands = [(MAY_1, "0"), (MAY_2, "0")]
    upsert_booking(1, "302")
    assert_rows(plan_job.result().select("day", "v"), [*off_commands, (MAY_1, "1")])
    assert_rows(alerts_job.result().select("day"), [(MAY_1,), (MAY_2,)])
    upsert_booking(2, None)
    assert_rows(plan_job.result().select("day", "v"), off_commands)
    assert_rows(alerts_job.result().select("day"), [(MAY_2,)])


def site_day_row(site_id, day):
    return {"site_id": site_id, "day": day, "published_ok": True, "ledger_ok": True}


def room_registry_row(site_id, room):
    return {"site_id": site_id, "room": room, "address": "panel", "denied": False}


def booking(site_id, **changed):
    row = {
        "booking_id": site_id,
        "site_id": site_id,
        "day": MAY_1,
        "row_no": 1,
        "landed_at": NOON,
    }
    return {**row, "source": "ledger", "location": "302", **changed}


def test_room_plan_picks_up_new_sites_days_and_rooms(spark, tmp_path):
    def write_planning_tables(days, rooms):
        site_days = [site_day_row(*day) for day in days]
        write_tables(
            tmp_path,
            site_days=site_days,
            room_registry=[room_registry_row(*r) for r in rooms],
        )

    def create_job():
        return RoomPlan(
            spark,
            str(tmp_path / "out"),
            *get_table_paths(str(tmp_path), *PLANNING_TABLES),
        )

    write_planning_tables([(1, MAY_1)], [(1, 302)])
    create_job()
    write_planning_tables([(1, MAY_1), (2, MAY_1)], [(1, 302), (2, 302)])
    job = create_job()
    assert_rows(job.result().select("site_id", "v"), [(1, "0"), (2, "0")])
    write_planning_tables([(1, MAY_1), (2, MAY_1), (2, MAY_2)], [(1, 104), (2, 302)])
    job.apply(make_frame(spark, "bookings", [booking(2)]), 0)
    expected = [
        (1, MAY_1, 104, "0"),
        (2, MAY_1, 302, "0"),
        (2, MAY_1, 302, "1"),
        (2, MAY_2, 302, "0"),
    ]
    assert_rows(job.result().select("site_id", "day", "room", "v"), expected)


def test_late_arriving_room_gets_commands_and_acks(spark, tmp_path):
    job = RoomOperations(spark, str(tmp_path), classes=["c9"], keyword="hall")
    lesson = booking(
        1, source="published", class_id="c9", published=True, location="hall 302"
    )
    ack = {"ack_id": 1, "site_id": 1, "day": MAY_1, "room": 302, "v": "1", "ok": True}
    first_batch = {
        "bookings": [booking(1), lesson],
        "command_acks": [ack, ack],
        "site_days": [site_day_row(1, MAY_1)],
    }
    for batch_id, tables in enumerate(
        [first_batch, {"room_registry": [room_registry_row(1, 302)]}]
    ):
        job.take(
            {table: make_frame(spark, table, rows) for table, rows in tables.items()},
            batch_id,
        )
    assert_rows(
        job.result().select("v", "outcome", "n_acks"),
        [("1", "ok", 1), ("0", "no_ack", 0)],
    )
    assert_rows(
        job.reconciliation.read().select("published_rooms", "status"),
        [([302], "match")],
    )


def test_late_arriving_replies_and_lookups_update_export(spark, tmp_path):
    job = ThreadExport(spark, str(tmp_path), replies_per_thread=2, video_keys=["key-1"])

    def apply_and_get_reply_counts(table, *fetches):
        job.take({table: make_frame(spark, table, fetches)}, 0)
        return [row.n_replies for row in job.result().collect()]

    pages = [
        fetch_record(n, [comment(7, count=3)], video_id=n, page_no=1) for n in (1, 2)
    ]
    request = {"video_id": 1, "root_rpid": 7, "page_no": 1}
    assert apply_and_get_reply_counts("comment_pages", *pages) == []
    assert apply_and_get_reply_counts("video_lookups", lookup(1), lookup(2)) == [0]
    assert apply_and_get_reply_counts(
        "reply_pages", fetch_record(1, [comment(0)] * 3, **request)
    ) == [2]
    assert apply_and_get_reply_counts(
        "reply_pages", fetch_record(2, "", 500, **request)
    ) == [0]
    assert (
        apply_and_get_reply_counts(
            "video_lookups", fetch_record(9, "", 500, video_key="key-1")
        )
        == []
    )
    assert_rows(job.totals.read(), [])
    assert_rows(job.unresolved_keys(), [("key-1", "http_error", None)])


def test_comment_export_picks_up_replies_added_to_side_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, video_lookups=[lookup(1)])
    input_paths = get_table_paths(data_dir, "video_lookups", "reply_pages")
    job = CommentExport(spark, str(tmp_path / "out"), *input_paths)
    page = fetch_record(1, [comment(7, count=1)], video_id=1, page_no=1)
    job.apply(make_frame(spark, "comment_pages", [page]), 0)
    reply = fetch_record(1, [comment(0)], video_id=1, root_rpid=7, page_no=1)
    write_tables(tmp_path, video_lookups=[lookup(1)], reply_pages=[reply])
    job.apply(make_frame(spark, "comment_pages", []), 1)
    assert_rows(job.result().select("n_replies"), [(1,)])


@pytest.mark.parametrize(
    "job_type, side_inputs, row_of",
    [
        (
            CommentExport,
            ["video_lookups", "reply_pages"],
            lambda n: fetch_record(n, [comment(n)], video_id=n, page_no=1),
        ),
        (RoomPlan, PLANNING_TABLES, booking),
        (HourlyLogins, [], lambda n: {"log_id": n, "site_id": n, "logged_at": NOON}),
        (
            DeviceStates,
            [],
            lambda n: {
                "ack_id": n,
                "site_id": 1,
                "room": n,
                "v": "1",
                "acked_at": NOON,
            },
        ),
    ],
)
def test_single_key_batch_has_bounded_write_amplification(
    spark, tmp_path, job_type, side_inputs, row_of
):
    keys = range(1, 501)
    data_dir = write_tables(
        tmp_path / "tables",
        video_lookups=map(lookup, keys),
        site_days=[site_day_row(n, MAY_1) for n in keys],
        room_registry=[room_registry_row(n, 302) for n in keys],
    )
    job = job_type(
        spark, str(tmp_path / "out"), *get_table_paths(data_dir, *side_inputs)
    )
    job.apply(make_frame(spark, job.source, map(row_of, keys)), 0)
    files_before = set(tmp_path.glob("out/**/*.parquet"))
    job.apply(make_frame(spark, job.source, [row_of(1)]), 1)
    files_after = set(tmp_path.glob("out/**/*.parquet"))
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        <= 6
    )
    assert job.result().count() >= len(keys)


def test_compacts_changes_and_ignores_uncommitted_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "FOLDED_AT_ONCE", 2)
    schema = "key int, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for key, values in [
        (1, [1, 2]),
        (2, [3]),
        (1, []),
        (3, [4]),
        (2, [5, 6]),
        (3, [7]),
    ]:
        updates_df = spark.createDataFrame([(key, value) for value in values], schema)
        table.replace(
            updates_df, Keys.of(["key"], spark.range(1).select(F.lit(key).alias("key")))
        )
    assert (tmp_path / "changes=0-3").exists()
    assert_rows(table.read(), [(2, 5), (2, 6), (3, 7)])
    (tmp_path / "changes=5-5/_SUCCESS").unlink()
    assert_rows(table.read(), [(2, 5), (2, 6), (3, 4)])


def test_read_by_keys_pushes_down_bucket_filter(spark, tmp_path):
    change_log = ChangeLog(
        spark, str(tmp_path), "id bigint", ["id"], lambda df: df.distinct()
    )
    change_log.add(spark.range(100))
    filtered_df = change_log.read(Keys.of(["id"], spark.range(2)))
    assert "In(bucket" in get_final_plan(filtered_df)
    assert_rows(filtered_df, [(0,), (1,)])


@pytest.mark.parametrize("n_batches", [1, 3])
def test_split_by_arrival_returns_consecutive_batches(spark, n_batches):
    batches = split_by_arrival(spark.range(90), "id", n_batches)
    ids = [sorted(row.id for row in batch_df.collect()) for batch_df in batches]
    assert len(ids) == n_batches and all(ids) and sum(ids, []) == list(range(90))

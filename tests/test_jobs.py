"""Tests for batch job outputs and rerun behaviour, using directories of synthetic files."""

import csv
import json
import os
from datetime import date, datetime
from pathlib import Path

import pytest

from opsflow.jobs.comments import export_comments
from opsflow.jobs.logins import archive_logs, merge_logs, report_logins
from opsflow.jobs.rooms import (
    plan_rooms,
    power_off_rooms,
    reconcile_rooms,
    report_switching,
)
from opsflow.jobs.timetables import (
    convert_timetables,
    date_timetables,
    export_timetables,
)
from opsflow.sinks import reports, workbooks
from opsflow.sinks.comment_csv import read_comments
from opsflow.sources.folders import read_files
from opsflow.sources.tables import get_table_paths
from tests import brute_force
from tests.awkward import MESSAGES
from tests.samples import (
    HEADER,
    NOON,
    zip_archive,
    comment,
    doc_rows,
    document,
    fetch_record,
    landed_file,
    lesson,
    lookup,
    one_sheet,
    timetable,
    workbook,
)
from tests.support import assert_rows, get_final_plan, write_tables

MAY_1, MAY_2 = date(2025, 5, 1), date(2025, 5, 2)


@pytest.fixture
def land(tmp_path):
    """Return a function that writes files to the input directory and returns its path."""

    def write_files(files):
        for name, content in files.items():
            path = tmp_path / "in box" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        return str(tmp_path / "in box")

    return write_files


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out 1")


@pytest.fixture
def stored(spark, out):
    return lambda table, *columns: spark.read.parquet(f"{out}/{table}").select(*columns)


def test_read_files_accepts_format_and_filters_paths_before_reading(spark, tmp_path):
    write_tables(tmp_path, log_files=[landed_file("a.xlsx", b"a")])
    input_dir = tmp_path / "table"
    input_dir.mkdir()
    (input_dir / "part-0.parquet").write_bytes(
        (tmp_path / "log_files.parquet").read_bytes()
    )
    assert_rows(
        read_files(spark, str(input_dir), "log_files", "parquet").select("path"),
        [("a.xlsx",)],
    )
    files_df = read_files(spark, str(input_dir), "log_files")
    assert_rows(files_df.select("path"), [("part-0.parquet",)])
    plan = get_final_plan(files_df.filter("endswith(path, 't')"))
    assert plan.index("ArrowEvalPython") < plan.index("EndsWith")


class TestLogins:
    RUN_DATE = date(2025, 1, 31)

    def test_builds_report_from_directory(self, spark, land, out, stored):
        cases_by_day = {
            20: (one_sheet(["id", "user"], ["1", "z"]), "skipped", 0),
            21: (
                one_sheet(["id", "user"], ["1", "a"], ["2", "c"], ["3", "a"]),
                "loaded",
                3,
            ),
            22: (one_sheet(["id", "user"]), "empty", 0),
            23: (b"<html>", "corrupt", 0),
            24: (zip_archive({"readme.txt": ""}), "error", 0),
            25: (b"", "corrupt", 0),
            30: (
                one_sheet(["user", "id", "note"], ["a"], ["NA", "2"], ["b"]),
                "loaded",
                3,
            ),
            31: (one_sheet(["id", "user"], ["1", "z"]), "skipped", 0),
        }
        files = {
            f"日志 100%/site-7/syslog_2025-01-{day}.xlsx": case
            for day, case in cases_by_day.items()
        }
        input_dir = land({path: content for path, (content, *_) in files.items()})
        for _ in range(2):
            report_logins(spark, input_dir, out, self.RUN_DATE)
        [report] = Path(out).glob("reports/site_id=7/*.txt")
        assert report.read_text("utf-8") == (
            "总数据行数: 6\n登录涉及人数： 3\n\na 出现次数: 3\nb 出现次数: 1\nc 出现次数: 1\n"
        )
        statuses = [(path, *expected) for path, (_, *expected) in files.items()]
        assert_rows(stored("file_status", "path", "status", "n_rows"), statuses)

        assert merge_logs(spark, input_dir, out, self.RUN_DATE, n_days=2).count() == 3
        assert [path.name for path in Path(out).glob("merged_log/log*")] == [
            "log_date=2025-01-30"
        ]

    @pytest.mark.parametrize("folder", ["reports", "merged_log"])
    def test_does_not_overwrite_unrelated_files(self, spark, land, out, folder):
        unrelated_file = Path(out, folder, "minutes.txt")
        unrelated_file.parent.mkdir(parents=True)
        unrelated_file.write_text("keep")
        with pytest.raises(FileExistsError, match="minutes.txt"):
            report_logins(spark, land({"notes.txt": b"x"}), out, self.RUN_DATE)
        assert unrelated_file.read_text() == "keep"

    def test_preserves_cells_with_blank_or_duplicate_headers(self, spark, land, out):
        sheet = one_sheet(["a", None, "a", "Unnamed: 1", "a.1"], list("123456"))
        merged_df = merge_logs(
            spark, land({"syslog_2025-01-30.xlsx": sheet}), out, self.RUN_DATE
        )
        names = ["a", "Unnamed: 1.1", "a.2", "Unnamed: 1", "a.1", "Unnamed: 5"]
        assert_rows(
            merged_df.select("site_id", "column_names", "cells"),
            [(0, names, list("123456"))],
        )

    def test_single_column_log_has_no_users(self, spark, land, out):
        input_dir = land({"syslog_2025-01-30.xlsx": one_sheet(["id"], ["1"])})
        lines_df = report_logins(spark, input_dir, out, self.RUN_DATE).select(
            "line_no", "line"
        )
        assert_rows(lines_df, enumerate(["总数据行数: 1", "登录涉及人数： 0", ""], 1))

    def test_writes_chunked_report_to_single_file(self, spark, out, monkeypatch):
        monkeypatch.setattr(reports, "LINES_PER_PIECE", 3)
        lines_df = spark.range(50, 0, -1).selectExpr(
            "1L site_id", "id line_no", "string(id) line"
        )
        reports.write_site_reports(lines_df, out)
        [file] = Path(out).glob("site_id=1/*.txt")
        assert file.read_text() == "".join(f"{n}\n" for n in range(1, 51))

    @pytest.mark.parametrize("last_id", [7, 2**63 - 1])
    def test_archive_logs(self, spark, land, tmp_path, out, stored, last_id):
        rows = [
            ["2025-05-02 07:00:00", "ann", "x"],
            ["NA"],
            ["2025-05-02 7:00:00", "bob"],
        ]
        log = one_sheet(["时间", "who", "who"], *rows)
        cases = {
            "syslog_2025-05-01.xlsx": (one_sheet(["who"], ["z"]), "already_archived"),
            "syslog_2025-05-02.xlsx": (log, None),
            "z/syslog_2025-05-02.xlsx": (one_sheet(["who"], ["y"]), "second_of_day"),
            "syslog_2025-05-03.xlsx": (log, "stale"),
            "syslog_2025-05-04.xlsx": (one_sheet(["用户"], ["z"]), "no_user_column"),
            "syslog_2025-05-05.xlsx": (b"", "corrupt"),
            "syslog_2025-02-30.xlsx": (log, "skipped"),
        }
        input_dir = land({path: content for path, (content, _) in cases.items()})
        write_tables(
            tmp_path,
            login_log=[{"log_id": last_id, "site_id": 0, "log_date": MAY_1}] * 2,
        )
        for _ in range(1 + (last_id == 7)):
            appended_df = archive_logs(
                spark,
                input_dir,
                f"{tmp_path}/login_log.parquet",
                out,
                {"user_name": ["who"]},
            )
        expected = [(1, "ann", datetime(2025, 5, 2, 7), None), (3, "bob", None, None)]
        assert_rows(
            appended_df.select("row_no", "user_name", "logged_at", "note"), expected
        )
        counts_df = stored("archive", "*").selectExpr(
            "count(*)", "count(DISTINCT log_id)", "count(landed_at)"
        )
        assert_rows(counts_df, [(4, 3, 2)])
        reasons = [(path, reason) for path, (_, reason) in cases.items() if reason]
        assert_rows(stored("unarchived_files", "path", "reason"), reasons)


class TestTimetables:
    def courses(self, path):
        sheet = brute_force.read_sheet(path.read_bytes(), "课表")
        assert sheet.header == list(workbooks.HEADERS.values())
        return [row[0] for row in sheet.rows]

    def test_converts_directory_to_workbooks(self, spark, land, out, stored):
        input_dir = land(
            {
                "site-1/mon/班 v1.2.docx": timetable("甲", "甲"),
                "site-1/tue/班 v1.2.docx": timetable("乙"),
                "site-1/plain.docx": document(),
                "site-1/empty.docx": b"",
                "site-1/loud.DOCX": timetable("丙"),
            }
        )
        convert_timetables(spark, input_dir, out)
        monday_file, tuesday_file = sorted(Path(out).glob("workbooks/**/*.xlsx"))
        assert monday_file == Path(out, "workbooks/site-1/mon/课表_班 v1.2.xlsx")
        assert (self.courses(monday_file), self.courses(tuesday_file)) == (
            ["甲", "甲"],
            ["乙"],
        )
        rejects = [
            ("site-1/plain.docx", "no_rows"),
            ("site-1/empty.docx", "unreadable"),
        ]
        assert_rows(stored("rejects", "path", "reason"), rejects)

        original_bytes = tuesday_file.read_bytes()
        convert_timetables(
            spark, land({"site-1/mon/班 v1.2.docx": timetable("丁")}), out
        )
        assert (
            self.courses(monday_file) == ["丁"]
            and tuesday_file.read_bytes() == original_bytes
        )
        assert os.listdir(monday_file.parent) == [monday_file.name]

    def test_reads_hidden_files_and_names_with_special_characters(
        self, spark, land, out, stored
    ):
        names = ["_b.docx", ".c.docx", "_old/班 9:00.docx"]
        input_dir = land(
            {"a.parquet": b"stray", **dict.fromkeys(names, timetable("甲"))}
        )
        assert_rows(
            convert_timetables(spark, input_dir, out).select("path"), zip(names)
        )
        files = ["课表__b.xlsx", "课表_.c.xlsx", "_old/课表_班 9:00.xlsx"]
        assert_rows(
            stored("workbook_index", "file", "is_renamed"), [(f, False) for f in files]
        )
        assert all(Path(out, "workbooks", file).exists() for file in files)

    def test_rerun_withdraws_workbook_of_corrupt_document(
        self, spark, land, out, stored
    ):
        file = Path(out, "workbooks/课表_a.xlsx")
        unrelated_file = Path(out, "workbooks/notes.xlsx")
        convert_timetables(spark, land({"a.docx": timetable("甲")}), out)
        unrelated_file.write_text("keep")
        for content, courses in [(b"broken", []), (timetable("乙"), ["乙"])]:
            convert_timetables(spark, land({"a.docx": content}), out)
            assert (
                self.courses(file) == courses and unrelated_file.read_text() == "keep"
            )
            assert_rows(
                stored("workbook_index", "file", "is_withdrawn"),
                [(file.name, not courses)],
            )

    def test_infers_year_rollover_with_custom_headers(
        self, spark, tmp_path, out, stored
    ):
        dates = [
            "1日",
            "11月1日",
            "1月2日",
            "12月3日",
            "13月4日",
            "２月29日",
            "8月5日",
            "2月6日",
            "7日",
        ]
        table = [["day's date", *HEADER[1:]], *(lesson("课", text) for text in dates)]
        rows = doc_rows("own", table) + doc_rows("usual", [HEADER, lesson("课")])
        path = f"{write_tables(tmp_path, doc_rows=rows)}/doc_rows.parquet"
        lessons_df = date_timetables(
            spark, path, out, 2027, {"date_text": ["day's date"]}
        )
        years = [2027, 2027, 2028, 2027, 2027, 2028, 2028, 2029, 2029]
        assert_rows(lessons_df.select("seq", "lesson_year"), enumerate(years, 1))
        assert_rows(
            lessons_df.filter("seq = 6").select("start_ts"),
            [(datetime(2028, 2, 29, 9),)],
        )
        assert_rows(
            stored("rejects", "doc_id", "column_name"), [("usual", "day's date")]
        )

    def test_sanitizes_path_traversal_and_overlong_names(
        self, spark, tmp_path, out, stored
    ):
        names = ["/../../../escaped", "_.._.._.._escaped", "长" * 300]
        rows = [row for name in names for row in doc_rows(name, [HEADER, lesson(name)])]
        export_timetables(
            spark, f"{write_tables(tmp_path, doc_rows=rows)}/doc_rows.parquet", out
        )
        files = list(tmp_path.glob("**/*.xlsx"))
        assert {file.parent for file in files} == {Path(out, "workbooks/site-1")}
        assert sorted(
            course for file in files for course in self.courses(file)
        ) == sorted(names)
        assert_rows(
            stored("workbook_index", "is_renamed"), [(True,), (False,), (True,)]
        )

    def test_splits_oversized_timetable_across_workbooks(
        self, spark, tmp_path, out, stored, monkeypatch
    ):
        monkeypatch.setattr(workbooks, "LESSONS_PER_WORKBOOK", 2)
        data_dir = write_tables(
            tmp_path, doc_rows=doc_rows("d", [HEADER, *map(lesson, "abcde")])
        )
        exported_df = export_timetables(spark, f"{data_dir}/doc_rows.parquet", out)
        assert_rows(
            exported_df.selectExpr("row_no", "cells[0]"),
            enumerate(["课程名称", *"abcde"], 1),
        )
        assert self.courses(Path(out, "workbooks/volume-2/site-1/课表_d.xlsx")) == [
            "c",
            "d",
        ]

        write_tables(tmp_path, doc_rows=doc_rows("d", [HEADER, *map(lesson, "abc")]))
        assert (
            export_timetables(spark, f"{data_dir}/doc_rows.parquet", out).count() == 4
        )
        volumes = [(1, False), (2, False), (3, True)]
        assert_rows(stored("workbook_index", "volume", "is_withdrawn"), volumes)
        assert self.courses(Path(out, "workbooks/volume-3/site-1/课表_d.xlsx")) == []


class TestComments:
    # The comments are synthetic; this one has every character that needs special handling in CSV.
    MESSAGE = ' a, "b"\\\r\nc '

    @pytest.fixture
    def inputs(self, tmp_path):
        tables = {
            "video_lookups": [
                lookup(1),
                fetch_record(2, '{"code": 4}', video_key="gone"),
            ],
            "comment_pages": [
                fetch_record(
                    1, [comment(7, "甲", self.MESSAGE, count=45)], video_id=1, page_no=1
                ),
                fetch_record(2, [comment(8, None, like=None)], video_id=1, page_no=2),
                fetch_record(3, [comment(9)], video_id=1, page_no=3),
            ],
            "reply_pages": [
                fetch_record(
                    1, [comment(0, "乙", None)], video_id=1, root_rpid=7, page_no=1
                ),
            ],
        }
        return get_table_paths(write_tables(tmp_path, **tables), *tables)

    def test_export_comments(self, spark, inputs, out, stored):
        export_comments(spark, *inputs, out, time_zone="Asia/Shanghai", limit=2)
        [file] = Path(out).glob("csv/*.csv")
        assert file.read_bytes().startswith(
            "用户,评论内容,点赞数,时间,子评论数,子评论\n".encode("utf-8-sig")
        )
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            _, first, second = csv.reader(csv_file, strict=True)
        time = "2023-11-15 06:13:20"
        reply = {"user": "乙", "content": None, "like_count": 0, "time": time}
        assert first[:5] == ["甲", self.MESSAGE, "0", time, "1"]
        assert json.loads(first[5]) == [reply] and "乙" in first[5]
        assert second == ["", "hello", "", time, "0", "[]"]
        assert_rows(
            stored("totals", "video_id", "n_comments", "stop_reason"), [(1, 2, "limit")]
        )
        assert_rows(stored("unresolved_keys", "*"), [("gone", "refused", "未知错误")])

    def test_edge_case_text_round_trips_through_python_and_spark(
        self, spark, tmp_path, out
    ):
        comments = [comment(n, text, text, like=n) for n, text in enumerate(MESSAGES)]
        tables = {
            "video_lookups": [lookup(1)],
            "comment_pages": [fetch_record(1, comments, video_id=1, page_no=1)],
            "reply_pages": [],
        }
        export_comments(
            spark, *get_table_paths(write_tables(tmp_path, **tables), *tables), out
        )
        [file] = Path(out).glob("csv/*.csv")
        with file.open(encoding="utf-8-sig", newline="") as csv_file:
            _, *records = csv.reader(csv_file, strict=True)
        assert [record[:2] for record in records] == [
            [text or ""] * 2 for text in MESSAGES
        ]
        actual_df = read_comments(spark, f"{out}/csv").select("user_name", "content")
        assert_rows(actual_df, [[text or None] * 2 for text in MESSAGES])

    def test_filters_videos_and_limits_replies(self, spark, inputs, out, stored):
        threads_df = export_comments(
            spark, *inputs, out, replies_per_thread=0, video_keys=["key-1"]
        )
        assert_rows(threads_df.select("n_replies"), [(0,)] * 3)
        assert stored("unresolved_keys", "*").isEmpty()
        assert export_comments(spark, *inputs, out, video_keys=["gone"]).isEmpty()

    def test_rerun_appends_new_file(self, spark, inputs, out):
        for _ in range(2):
            export_comments(spark, *inputs, out, folder_per_video=True)
        first, second = Path(out).glob("csv/video_id=1/*.csv")
        assert first.read_bytes() == second.read_bytes()


class TestRooms:
    @staticmethod
    def sheet(*locations):
        return [[None] * 6 + [text] for text in ("地点", *locations)]

    @pytest.fixture
    def data_dir(self, tmp_path):
        registry = [
            {
                "site_id": 1,
                "room": room,
                "address": f"panel-{room}",
                "denied": room == 101,
            }
            for room in (101, 104, 302)
        ]
        days = [{"site_id": 1, "day": day} for day in (MAY_1, MAY_2)]
        ack = {
            **days[0],
            "ack_id": 1,
            "room": 104,
            "v": "1",
            "ok": True,
            "acked_at": NOON,
        }
        return write_tables(
            tmp_path, room_registry=registry, site_days=days, command_acks=[ack]
        )

    @pytest.fixture
    def inputs(self, land, data_dir):
        ledger = {
            "05.01": self.sheet("0302", "101", "104室", "999"),
            "05.02": [["too narrow"]],
        }
        files = {
            "site-1/台账.xlsx": workbook(ledger),
            "site-1/~$台账.xlsx": b"lock",
            "site-1/2025-05-01课程表.xlsx": one_sheet(
                *self.sheet("教学楼302", "综合楼104")
            ),
        }
        return land(files), f"{data_dir}/room_registry.parquet"

    def test_plan_rooms(self, spark, inputs, out, stored):
        plan_rooms(spark, *inputs, out, MAY_1, MAY_2)
        assert plan_rooms(spark, *inputs, out, MAY_2, MAY_2).count() == 3
        off_commands = [
            (day, room, "0") for day in (MAY_1, MAY_2) for room in (101, 104, 302)
        ]
        on_commands = [(MAY_1, 104, "1"), (MAY_1, 302, "1")]
        assert_rows(stored("commands", "day", "room", "v"), on_commands + off_commands)
        room_sets = [(MAY_1, [104, 302], [101, 999]), (MAY_2, [], [])]
        assert_rows(stored("room_sets", "day", "auto_rooms", "manual_rooms"), room_sets)
        assert_rows(
            stored("unavailable_ledgers", "day", "status"), [(MAY_2, "too_narrow")]
        )

    def test_rerun_clears_resolved_alert(self, spark, land, inputs, out, stored):
        reconcile_rooms(spark, *inputs, out, MAY_1, MAY_2)
        unavailable_alert = (MAY_2, "source_unavailable")
        assert_rows(
            stored("alerts", "day", "status"), [(MAY_1, "mismatch"), unavailable_alert]
        )
        reasons = [("published", "no_file"), ("ledger", "too_narrow")]
        assert_rows(stored("unavailable_sources", "source", "status"), reasons)

        land(
            {
                "site-1/2025-05-01课程表.xlsx": one_sheet(
                    *self.sheet("教学楼302", "教学楼104")
                )
            }
        )
        reconcile_rooms(spark, *inputs, out, MAY_1, MAY_1)
        assert_rows(stored("alerts", "day", "status"), [unavailable_alert])

    def test_uses_latest_ledger_even_if_unreadable(
        self, spark, land, inputs, out, stored
    ):
        os.utime(Path(land({"site-1/new.xlsx": b""}), "site-1/台账.xlsx"), (0, 0))
        assert plan_rooms(spark, *inputs, out, MAY_1, MAY_1).filter("v = '1'").isEmpty()
        assert_rows(stored("unavailable_ledgers", "status"), [("unreadable",)])

    def test_switch_report(self, spark, inputs, data_dir, out, stored):
        acks_path = f"{data_dir}/command_acks.parquet"
        report_df = report_switching(spark, *inputs, acks_path, out, MAY_1, MAY_1)
        outcomes = {"0302": "manual", "101": "manual", "104": "ok", "999": "manual"}
        assert_rows(report_df.select("room_text", "outcome"), outcomes.items())
        commands = [(104, "1"), (101, "0"), (104, "0"), (302, "0")]
        assert_rows(stored("switch_commands", "room", "v"), commands)

    def test_power_off_for_single_day(self, spark, data_dir, out, stored):
        paths = get_table_paths(data_dir, "site_days", "room_registry", "command_acks")
        power_off_rooms(spark, *paths, out, first_day=MAY_2)
        expected = [(MAY_2, room, "no_ack") for room in (101, 104, 302)]
        assert_rows(stored("power_off", "day", "room", "outcome"), expected)

"""Compare workbook and document queries against brute-force reference implementations."""

import re
from collections import Counter, defaultdict
from datetime import datetime, time
from itertools import pairwise

import pytest

from opsflow.plans import logins, rooms, timetables
from opsflow.plans.statements import build_statement
from tests import brute_force
from tests.support import assert_rows, sql_rows, table_rows, write_tables


class TestLogWorkbooks:
    @pytest.fixture(scope="class")
    @staticmethod
    def logs(data_dir):
        return brute_force.read_logs(table_rows(data_dir, "log_files"))

    def test_triage(self, spark, data_dir, logs):
        expected = [
            (f["path"], f["site_id"], sheet.status, len(sheet.rows))
            for f, sheet in logs
        ]
        assert_rows(logins.workbook_triage(spark, data_dir).drop("detail"), expected)

    def test_rows(self, spark, data_dir, logs):
        expected = [
            (file["path"], row_no, sheet.header, cells)
            for file, sheet in logs
            for row_no, cells in enumerate(sheet.rows, 1)
        ]
        assert_rows(logins.workbook_rows(spark, data_dir), expected)

    def test_merge(self, spark, data_dir, logs):
        assert_rows(
            logins.login_merge_job(spark, data_dir), brute_force.merged_log(logs)
        )

    def test_archive(self, spark, data_dir, logs):
        expected = brute_force.archived_rows(logs, table_rows(data_dir, "login_log"))
        assert_rows(logins.login_archive_job(spark, data_dir), expected)

    def test_report(self, spark, data_dir, logs):
        expected = [
            (site, *line)
            for site, lines in brute_force.reports(logs).items()
            for line in enumerate(lines, 1)
        ]
        assert_rows(logins.login_report_job(spark, data_dir), expected)

    def test_window_audit(self, spark, data_dir, logs):
        assert_rows(
            logins.log_window_audit(spark, data_dir), brute_force.window_audit(logs)
        )

    def test_header_drift(self, spark, data_dir, logs):
        assert_rows(
            logins.log_header_drift(spark, data_dir), brute_force.header_drift(logs)
        )

    def test_stream(self, spark, data_dir, logs):
        counts_by_site = defaultdict(Counter)
        for file, sheet in logs:
            counts_by_site[file["site_id"]].update(
                {sheet.status: 1, "rows": len(sheet.rows)}
            )
        metrics = ["loaded", "empty", "corrupt", "error", "skipped", "rows"]
        expected = [
            (site, *(counts[metric] for metric in metrics))
            for site, counts in counts_by_site.items()
        ]
        assert_rows(logins.stream_log_ingest(spark, data_dir), expected)


class TestWordTimetables:
    @pytest.fixture(scope="class")
    @staticmethod
    def uploads(data_dir, tmp_path_factory):
        """Return the files in upload order, each with its table rows, status and lessons."""
        files = {file["path"]: file for file in table_rows(data_dir, "timetable_files")}
        extracted_rows = []
        for path, file in files.items():
            rows = brute_force.read_docx_rows(file["content"])
            status = (
                "unreadable" if rows is None else "converted" if rows else "no_rows"
            )
            if not path.endswith(".docx"):
                rows, status = [], "skipped"
            file.update(rows=rows or [], status=status, lessons=[])
            columns = ["site_id", "doc_id", "table_no", "row_no", "cells"]
            extracted_rows += [
                dict(zip(columns, (0, path, *row))) for row in file["rows"]
            ]
        tables_dir = write_tables(
            tmp_path_factory.mktemp("extracted"), doc_rows=extracted_rows
        )
        for _, path, reason, _ in sql_rows(
            tables_dir, build_statement("timetable_rejects")
        ):
            files[path]["status"] = reason
        for _, path, *lesson in sql_rows(
            tables_dir, build_statement("clean_timetable")
        ):
            files[path]["lessons"].append(lesson[:9])
        return sorted(
            files.values(), key=lambda file: (file["modified_at"], file["path"])
        )

    @pytest.fixture
    def versions(self, uploads):
        versions_by_doc = defaultdict(list)
        for file in uploads:
            if file["lessons"]:
                versions_by_doc[file["site_id"], file["path"].split("/")[-1]].append(
                    file
                )
        return versions_by_doc

    def test_table_rows(self, spark, data_dir, uploads):
        expected = [(file["path"], *row) for file in uploads for row in file["rows"]]
        assert_rows(timetables.docx_table_rows(spark, data_dir), expected)

    def test_status(self, spark, data_dir, uploads):
        expected = [
            (f["path"], f["site_id"], f["status"], len(f["lessons"])) for f in uploads
        ]
        assert_rows(
            timetables.timetable_file_status(spark, data_dir).drop("detail"), expected
        )

    def test_fault_report_includes_every_rejection(self, spark, data_dir, uploads):
        rejections = {
            f["path"]: f["status"]
            for f in uploads
            if f["status"] not in ("converted", "skipped")
        }
        actual = {
            row[:2]
            for row in timetables.timetable_fault_report(spark, data_dir).collect()
        }
        assert rejections.items() <= actual and rejections.keys() == {
            path for path, _ in actual
        }

    def test_convert(self, spark, data_dir, versions):
        expected = [
            (file["path"], seq, site, f"课表_{name[:-5]}.xlsx", *values)
            for (site, name), files in versions.items()
            for file in files
            for seq, *values in file["lessons"]
        ]
        assert_rows(timetables.timetable_convert_job(spark, data_dir), expected)

    def test_revision_diff(self, spark, data_dir, versions):
        def count_lessons(file):
            return Counter((lesson[1], *lesson[3:8]) for lesson in file["lessons"])

        expected = []
        for files in versions.values():
            for old, new in pairwise(files):
                changes = count_lessons(new)
                changes.subtract(count_lessons(old))
                expected += [
                    (new["path"], *key, old["path"], n)
                    for key, n in changes.items()
                    if n
                ]
        assert expected
        assert_rows(timetables.timetable_revision_diff(spark, data_dir), expected)

    def test_stream(self, spark, data_dir, versions):
        expected = [
            (*doc_key, seq, files[-1]["path"], *values)
            for doc_key, files in versions.items()
            for seq, *values in files[-1]["lessons"]
        ]
        assert_rows(timetables.stream_timetable_upsert(spark, data_dir), expected)


def test_year_rollover_changes_only_lesson_years(spark, sample_dir, tmp_path):
    tables_dir = write_tables(
        tmp_path, doc_rows=table_rows(sample_dir, "winter_doc_rows")
    )
    years, state_by_doc = {}, {}
    dates_sql = f"SELECT site_id, doc_id, seq, month_text FROM ({build_statement('timetable_dates')})"
    for site, doc, seq, text in sorted(sql_rows(tables_dir, dates_sql)):
        year, prev_month = state_by_doc.get((site, doc), (2025, None))
        if re.fullmatch("[0-9０-９]+", text or "") and 1 <= (month := int(text)) <= 12:
            month_delta = month - (prev_month or month)
            year, prev_month = year + (month_delta <= -6) - (month_delta >= 7), month
        state_by_doc[site, doc], years[site, doc, seq] = (year, prev_month), year

    def parse_timestamp(text):
        try:
            match = re.fullmatch(
                "/".join(["([0-9０-９]+)"] * 6), re.sub("[ :]", "/", text)
            )
            return match and datetime(*map(int, match.groups()))
        except (ValueError, OverflowError):
            return None

    expected = []
    for row in sql_rows(tables_dir, build_statement("clean_timetable")):
        key, year = row[:3], years[row[:3]]
        time_strings = [f"{year}{text[4:]}" for text in row[7:9]]
        expected.append(
            (
                *key,
                year,
                *row[3:7],
                *time_strings,
                *row[9:11],
                *map(parse_timestamp, time_strings),
                row[13],
            )
        )
    assert len(set(years.values())) > 1
    assert_rows(timetables.timetable_year_rollover(spark, sample_dir), expected)


class TestScheduleWorkbooks:
    @pytest.fixture(scope="class")
    @staticmethod
    def schedules(data_dir):
        return brute_force.day_schedules(table_rows(data_dir, "schedule_files"))

    @pytest.fixture
    def registry(self, data_dir):
        return table_rows(data_dir, "room_registry")

    @pytest.fixture
    def automatic(self, schedules, registry):
        """Map (site, day, source) to its sorted list of booked rooms under automatic control."""
        allowed = {
            (row["site_id"], row["room"]) for row in registry if not row["denied"]
        }
        rooms_by_key = {}
        for (site, day, source), (_, locations) in schedules.items():
            filtered_locations = [
                text for text in locations if source == "ledger" or "教学" in text
            ]
            room_numbers = brute_force.room_numbers(filtered_locations)
            rooms_by_key[site, day, source] = sorted(
                room for room in room_numbers if (site, room) in allowed
            )
        return rooms_by_key

    def test_locations(self, spark, data_dir, schedules):
        expected = [(*key, *value) for key, value in schedules.items()]
        assert_rows(rooms.schedule_locations(spark, data_dir), expected)

    def test_plan(self, spark, data_dir, registry, automatic):
        expected = [
            (
                site,
                day,
                row["room"],
                v,
                row["address"],
                "17",
                "0",
                datetime.combine(day, due_time),
            )
            for (site, day, source), booked_rooms in automatic.items()
            for row in registry
            for v, due_time in (("1", time(7)), ("0", time(22)))
            if source == "ledger"
            and row["site_id"] == site
            and (v == "0" or row["room"] in booked_rooms)
        ]
        assert_rows(rooms.room_plan_job(spark, data_dir), expected)

    def test_reconcile(self, spark, data_dir, schedules, automatic):
        expected = []
        for site, day in {key[:2] for key in schedules}:
            keys = [(site, day, "published"), (site, day, "ledger")]
            published, ledger = map(automatic.get, keys)
            body = f"校园{published}；\n文件{ledger}".replace("[", "{").replace(
                "]", "}"
            )
            if any(schedules[key][0] != "ok" for key in keys):
                outcome = "source_unavailable", "课表不一致", body
            elif published != ledger:
                outcome = "mismatch", "课表不一致", body
            else:
                outcome = "match", None, None
            expected.append((site, day, published, ledger, *outcome))
        assert_rows(rooms.room_reconcile_job(spark, data_dir), expected)

    def test_switch_report(self, spark, data_dir, schedules, registry):
        allowed = {
            (row["site_id"], str(row["room"])) for row in registry if not row["denied"]
        }
        acks = table_rows(data_dir, "command_acks")
        acks.sort(key=lambda ack: (ack["acked_at"], ack["ack_id"]))
        latest_ack_status = {
            (ack["site_id"], ack["day"], str(ack["room"])): (
                "ok" if ack["ok"] else "failed"
            )
            for ack in acks
            if ack["v"] == "1"
        }
        expected = [
            (
                *room_key,
                (
                    latest_ack_status.get(room_key, "no_ack")
                    if (site, room_text) in allowed
                    else "manual"
                ),
            )
            for (site, day, source), (_, locations) in schedules.items()
            for room_text in brute_force.first_numbers(locations)
            for room_key in [(site, day, room_text)]
            if source == "ledger"
        ]
        assert_rows(rooms.room_switch_report_job(spark, data_dir), expected)

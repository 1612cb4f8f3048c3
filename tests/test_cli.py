"""Tests for running jobs, streams and queries from the CLI."""

from pathlib import Path

import pytest

from opsflow import cli
from tests.samples import one_sheet, timetable
from tests.support import assert_rows

COMMAND_REGISTRIES = {"job": cli.JOBS, "stream": cli.STREAMS, "query": cli.QUERIES}


@pytest.mark.parametrize("kind", COMMAND_REGISTRIES)
def test_every_command_has_help(kind, capsys):
    parser = cli.build_parser()
    for name in COMMAND_REGISTRIES[kind]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([kind, name, "--help"])
        assert exc_info.value.code == 0 and name in capsys.readouterr().out


def test_every_command_is_documented():
    root = Path(__file__).parents[1]
    docs = "".join(
        (root / name).read_text("utf-8") for name in ("README.md", "QUERIES.md")
    )
    assert [
        name
        for names in COMMAND_REGISTRIES.values()
        for name in names
        if name not in docs
    ] == []


def test_runs_job(spark, tmp_path, capsys):
    input_dir = tmp_path / "logs"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for day in (5, 8):
        (input_dir / f"syslog_2025-05-0{day}.xlsx").write_bytes(
            one_sheet(["id", "user"], ["1", "ann"])
        )
    options = f"--log-files {input_dir} --output {output_dir} --run-date 2025-05-09 --n-days 2"
    cli.main(["job", "merge-logs", *options.split()])
    assert capsys.readouterr().out.startswith("1 rows")


def test_runs_stream(spark, tmp_path):
    input_dir = tmp_path / "uploads"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "plan.docx").write_bytes(timetable("课"))
    options = f"--inbox {input_dir} --plain-files --output {output_dir} --year 2030"
    cli.main(["stream", "current-timetables", *options.split()])
    lessons_df = spark.read.parquet(f"{output_dir}/lessons")
    assert_rows(
        lessons_df.select("doc_name", "start_text"),
        [("plan.docx", "2030/05/06 9:00:00")],
    )


def test_runs_query(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "ranking")
    cli.main(
        ["query", "login_ranking", "--data-dir", sample_dir, "--save-as", output_dir]
    )
    assert spark.read.parquet(output_dir).columns == [
        "user_name",
        "n_logins",
        "rank_no",
    ]


def test_parses_list_and_mapping_options():
    def parse_options(*args):
        return cli.build_parser().parse_args(
            [*args, "--inbox", "in", "--output", "out"]
        )

    assert parse_options(
        "stream", "room-operations", "--classes", "c1", "c2"
    ).classes == ["c1", "c2"]
    options = parse_options(
        "stream", "current-timetables", "--headers", '{"teacher": ["老师"]}'
    )
    assert options.headers == {"teacher": ["老师"]}

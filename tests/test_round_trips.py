"""Test that arbitrary text round-trips through the CSV and workbook exports."""

import csv
from itertools import product
from pathlib import Path

from pyspark.sql import functions as F

from opsflow.formats import xlsx
from opsflow.sinks import workbooks
from opsflow.sinks.comment_csv import append_comments, read_comments
from tests.support import assert_rows


def generate_text_combinations(tokens):
    """Return every concatenation of up to three of the given edge-case tokens."""
    return [
        "".join(parts)
        for length in range(4)
        for parts in product(tokens, repeat=length)
    ]


def test_csv_round_trip(spark, tmp_path):
    texts = generate_text_combinations(
        ['"', ",", "\\", "\n", "\r", " ", "\t", "#", "\x00", "\ufeff", "a", "😀"]
    )
    export_df = spark.createDataFrame(
        list(enumerate(texts)), "pos bigint, text string"
    ).selectExpr(
        "pos % 3 AS video_id",
        "1 AS page_no",
        "pos",
        "text AS user_name",
        "text AS content",
        "pos AS like_count",
        "text AS time_text",
        "0 AS n_replies",
        "to_json(array(struct(text AS user))) AS replies_json",
    )
    append_comments(export_df, str(tmp_path))
    actual_df = read_comments(spark, str(tmp_path))
    expected = [(n, text or None, text or None, [text]) for n, text in enumerate(texts)]
    assert_rows(
        actual_df.select("like_count", "user_name", "content", "replies.user"), expected
    )

    records = []
    for path in Path(tmp_path).glob("*.csv"):
        with path.open(encoding="utf-8-sig", newline="") as file:
            records += csv.DictReader(file, strict=True)
    assert {int(record["点赞数"]): record["用户"] for record in records} == dict(
        enumerate(texts)
    )


def test_workbook_round_trip(spark, tmp_path):
    tokens = [
        "</row>",
        "&amp;",
        "]]>",
        "\n",
        "\r",
        " ",
        "=",
        "_",
        "_x005F",
        "x0041_",
        "NA",
        "😀",
    ]
    texts = [*generate_text_combinations(tokens), "007", "null", "长" * 100_000]
    lessons_df = spark.createDataFrame(
        list(enumerate(texts, 1)), "seq bigint, text string"
    )
    export_df = lessons_df.withColumns(
        {
            "file_name": F.lit("a.xlsx"),
            **dict.fromkeys(workbooks.HEADERS, F.col("text")),
        }
    )
    index_df = workbooks.write_workbooks(export_df, [], F.lit(["all"]), str(tmp_path))
    expected = [list(workbooks.HEADERS.values()), *([text] * 8 for text in texts)]
    actual_df = workbooks.read_workbooks(index_df, str(tmp_path))
    assert_rows(actual_df.select("row_no", "cells"), enumerate(expected, 1))

    chunks = xlsx.sheet_chunks(
        (tmp_path / "workbooks/all/a.xlsx").read_bytes(), [workbooks.SHEET_NAME]
    )
    assert [cells[0] or "" for *_, chunk in chunks for cells in chunk] == texts

"""Tests that the timetable export avoids unnecessary shuffles of cell data."""

import re

from pyspark.sql import functions as F

from opsflow.jobs.timetables import export_timetables
from opsflow.operators.timetables import Timetables
from opsflow.sinks import workbooks
from tests.samples import HEADER, doc_rows, lesson
from tests.support import assert_rows, get_final_plan, make_frame, write_tables


def test_read_workbooks_repartitions_only_large_sheets(spark, tmp_path):
    lessons_df = spark.range(1, 2001).selectExpr(
        "id AS seq",
        "explode(IF(id <= 200, array('short', 'long'), array('long'))) AS file_name",
        *(f"repeat('x', 300) AS {name}" for name in workbooks.HEADERS),
    )
    index_df = workbooks.write_workbooks(lessons_df, [], F.lit(["all"]), str(tmp_path))
    rows_df = workbooks.read_workbooks(index_df, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats_df = rows_df.groupBy("file_name").agg(
        F.count("*"), F.count_distinct("task") > 1
    )
    assert_rows(partition_stats_df, [("short", 201, False), ("long", 2001, True)])


def test_checkpointed_blocks_are_not_shuffled_or_summarized_again(spark, as_if_large):
    rows = doc_rows(
        "d", [HEADER, lesson("a"), lesson("b", "7日")], [HEADER, lesson("c", "8日")]
    )
    timetables = Timetables(make_frame(spark, "doc_rows", rows), fan_in=2)
    timetables.checkpoint_with_summaries()
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"

    lessons_df = timetables.lessons().select("seq", "lesson_date")
    shuffles_by_block = re.findall(
        r"Exchange hashpartitioning\([^)]*block#", get_final_plan(lessons_df)
    )
    assert len(shuffles_by_block) == 1
    assert "Join" not in get_final_plan(timetables.verdicts())
    assert_rows(lessons_df, [(1, "2025/05/06"), (2, "2025/05/07"), (3, "2025/05/08")])


def test_export_drops_duplicate_blank_and_null_key_rows(spark, tmp_path):
    base_rows = doc_rows(
        "good", [HEADER, lesson("a & b"), [None] * len(HEADER), [], lesson(None)]
    )
    null_key_rows = [
        {**row, key: None} for row in base_rows for key in row if key != "cells"
    ]
    rows = [
        *base_rows,
        *base_rows,
        {**base_rows[0], "row_no": 9, "cells": None},
        *null_key_rows,
    ]
    data_dir = write_tables(tmp_path, doc_rows=[*rows, *doc_rows("rejected", [HEADER])])
    exported_df = export_timetables(
        spark, f"{data_dir}/doc_rows.parquet", str(tmp_path / "out")
    )
    expected = [
        ("good", *row) for row in enumerate(["课程名称", "a & b", "未命名课程"], 1)
    ]
    assert_rows(exported_df.selectExpr("doc_id", "row_no", "cells[0]"), expected)

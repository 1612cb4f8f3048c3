"""Tests for physical plan properties that affect scalability on a cluster."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from opsflow.operators.devices import (
    get_command_outcomes,
    get_outcomes_from_distinct_acks,
)
from opsflow.operators.lessons import find_conflict_groups, find_conflicts
from opsflow.operators.relational import skew_join
from opsflow.operators.rooms import build_off_commands
from opsflow.operators.timetables import Timetables
from opsflow.plans import comments, logins, timetables
from opsflow.scratch import Workspace, new_scratch_path, get_scratch_root
from tests.samples import HEADER, doc_rows, lesson
from tests.support import assert_rows, get_final_plan, make_frame

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df):
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_join_splits_hot_key_when_plain_join_does_not(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "IF(id % 9 = 0, id, 1) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(counts_df, "key"))
    assert "skew=true" in get_final_plan(skew_join(df, counts_df, ["key"]))
    assert "skew=true" in get_final_plan(
        skew_join(df, counts_df, ["key"]).groupBy("key").sum()
    )


def test_distinct_acks_are_joined_to_commands_once(spark):
    key_exprs = ["1L AS site_id", "DATE '2025-03-03' AS day", "'0' AS v"]
    commands_df = spark.range(4).selectExpr(*key_exprs, "id AS room")
    acks_df = spark.range(8).selectExpr(
        *key_exprs,
        "id % 3 AS room",
        "id AS ack_id",
        "timestamp_seconds(id DIV 4) AS acked_at",
        "id % 2 = 0 AS ok",
        "string(id) AS response",
    )
    outcomes_df = get_outcomes_from_distinct_acks(commands_df, acks_df)
    assert get_final_plan(outcomes_df).count("Join") == 1
    assert sorted(outcomes_df.collect()) == sorted(
        get_command_outcomes(commands_df, acks_df).collect()
    )


def test_skew_join_rejects_key_types_that_hash_differently(spark):
    with pytest.raises(TypeError, match="id"):
        skew_join(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


@pytest.mark.parametrize("n_tables", [1, 5000])
def test_large_document_does_not_skew_partitions(spark, n_tables):
    tables = [[lesson("more", "7日")] * (5000 // n_tables)] * n_tables
    rows = doc_rows("huge", [HEADER, lesson("first")], *tables)
    lessons_df = Timetables(make_frame(spark, "doc_rows", rows), fan_in=50).lessons()
    assert largest_task_share(lessons_df) < 0.3
    summary_df = lessons_df.groupBy("lesson_date").agg(
        F.count_distinct("seq"), F.max("seq")
    )
    assert_rows(summary_df, [("2025/05/06", 1, 1), ("2025/05/07", 5000, 5001)])


def test_large_conflict_group_does_not_skew_partitions(spark):
    lesson_rows = [lesson("课", teacher="")]
    rows = [
        row for n in range(300) for row in doc_rows(f"{n:03}", [HEADER, *lesson_rows])
    ]
    lessons_df = Timetables(make_frame(spark, "doc_rows", rows)).lessons()
    pairs_df = find_conflicts(lessons_df, lessons_per_salt=4)
    assert pairs_df.count() == pairs_df.distinct().count() == 300 * 299 // 2
    assert largest_task_share(pairs_df) < 0.3
    groups_df = find_conflict_groups(lessons_df, lessons_df.select("site_id", "doc_id"))
    assert_rows(groups_df.select("group_doc_id", "group_size"), [("000", 300)] * 300)


def test_off_commands_for_large_site_do_not_skew_partitions(spark):
    registry_df = spark.range(4000).selectExpr(
        "1L site_id", "id room", "'panel' address"
    )
    days_df = spark.range(5).selectExpr(
        "1L site_id", "DATE '2025-05-01' + int(id) AS day"
    )
    commands_df = build_off_commands(days_df, registry_df)
    assert (
        commands_df.distinct().count() == 20_000
        and largest_task_share(commands_df) < 0.3
    )


@pytest.mark.parametrize(
    "query, n_tables",
    [
        (timetables.timetable_stitch, 1),
        (timetables.timetable_quality, 1),
        (comments.comment_page_walk, 1),
        (comments.comment_threads, 2),
        (comments.commenter_reach_approx, 2),
        (logins.login_totals, 1),
    ],
)
def test_each_table_is_scanned_once(spark, sample_dir, query, n_tables):
    assert get_final_plan(query(spark, sample_dir)).count("FileScan") == n_tables


def test_response_json_is_parsed_once(spark, sample_dir):
    assert (
        get_final_plan(comments.comment_roots(spark, sample_dir)).count(".parseJson")
        == 1
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure, sample_dir):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(logins.login_totals(spark, sample_dir))
    assert "GreaterThanOrEqual(log_date,2025-04-17)" in plan
    assert "ReadSchema: struct<user_name:string,log_date:date,site_id:bigint>" in plan


def test_top_comments_are_limited_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_final_plan(
        comments.comment_top_liked(spark, sample_dir)
    )


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_workspace_coalesces_only_small_tables_and_deletes_on_release(spark):
    workspace = Workspace(spark, "sizes")
    small_df, large_df = (
        workspace.store(spark.range(n).select(F.rand(0))) for n in (9, 500_000)
    )
    assert "Exchange" not in get_final_plan(small_df.groupBy().count())
    assert "Exchange" in get_final_plan(large_df.groupBy().count())
    workspace.release(large_df)
    [workspace_dir] = Path(get_scratch_root(spark)).glob("sizes-*")
    assert len([*workspace_dir.iterdir()]) == 1 and small_df.count() == 9


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))

"""Scheduling conflicts, teacher workload and ledger gaps across a site's timetables.

Lessons start and end on the same day, on whole minutes. Grouping by start time therefore yields
at most 1,440 rows per resource (teacher or location) and day, regardless of the lesson count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.lessons import EXTERNAL_AFFILIATION
from opsflow.functions.rooms import extract_room_number
from opsflow.functions.times import minute_of_day
from opsflow.operators.graphs import connected_components
from opsflow.operators.ordering import label_runs
from opsflow.operators.relational import skew_join, get_partition_count
from opsflow.operators.timetables import DOCUMENT_KEYS, get_dated_lessons
from opsflow.scratch import materialize

RESOURCE_DAY_KEYS = ["site_id", "kind", "resource", "day"]
LESSONS_PER_SALT = 64


def get_scheduled_lessons(lessons: DataFrame) -> DataFrame:
    """Return lessons with a valid time range, as `day` plus `start` and `end` minutes of the day."""
    valid_lessons = get_dated_lessons(
        lessons, "teacher", "affiliation", "location"
    ).filter("start_ts < end_ts")
    return valid_lessons.withColumns(
        {
            "day": F.to_date("start_ts"),
            "start": minute_of_day("start_ts"),
            "end": minute_of_day("end_ts"),
        }
    ).drop("start_ts", "end_ts")


def _explode_resources(lessons: DataFrame) -> DataFrame:
    """Return one row per lesson and assigned resource (location or teacher)."""
    unpivot_sql = (
        "stack(2, 'location', location, 'teacher', teacher) AS (kind, resource)"
    )
    assignments = get_scheduled_lessons(lessons).selectExpr(
        *DOCUMENT_KEYS, "seq", "day", "start", "end", unpivot_sql
    )
    return materialize(assignments.filter("resource != ''"))


def find_conflicts(
    lessons: DataFrame, lessons_per_salt: int = LESSONS_PER_SALT
) -> DataFrame:
    """Find pairs of overlapping lessons that share a location or teacher.

    Two lessons overlap if and only if one is in progress when the other starts. Joining each lesson
    only to those that start during it avoids generating non-overlapping pairs, so the cost scales
    with the output size. Skewed start times are salted across tasks.
    """
    assignments = _explode_resources(lessons).selectExpr(
        *RESOURCE_DAY_KEYS, "struct(start, doc_id, seq, end) AS lesson"
    )
    daily_starts = (
        assignments.groupBy(*RESOURCE_DAY_KEYS, "lesson.start")
        .count()
        .withColumn("n_salts", F.ceil(F.col("count") / lessons_per_salt))
        .groupBy(*RESOURCE_DAY_KEYS)
        .agg(
            F.collect_list(F.struct("start", "n_salts")).alias("starts"),
            F.sum("count").alias("n_claims"),
        )
        .filter("n_claims > 1")
    )
    active_at_start = skew_join(
        assignments, daily_starts, RESOURCE_DAY_KEYS
    ).selectExpr(
        *RESOURCE_DAY_KEYS,
        "lesson",
        "inline(filter(starts, s -> s.start >= lesson.start AND s.start < lesson.end))",
    )
    running = active_at_start.selectExpr(
        *RESOURCE_DAY_KEYS,
        "start",
        "explode(sequence(0, n_salts - 1)) AS salt",
        "lesson AS running",
    )
    starting = active_at_start.filter("start = lesson.start").selectExpr(
        *RESOURCE_DAY_KEYS,
        "start",
        "pmod(xxhash64(lesson), n_salts) AS salt",
        "lesson AS starting",
    )
    join_keys = [*RESOURCE_DAY_KEYS, "start", "salt"]
    n_partitions = get_partition_count(lessons)
    pair_sql = (
        "struct(running.doc_id, running.seq), struct(starting.doc_id, starting.seq)"
    )
    return (
        running.repartition(n_partitions, *join_keys)
        .join(starting.repartition(n_partitions, *join_keys), join_keys)
        .filter("running < starting")
        .selectExpr("*", f"least({pair_sql}) AS a", f"greatest({pair_sql}) AS b")
        .selectExpr(
            "site_id",
            "kind",
            "a.doc_id AS doc_id_a",
            "a.seq AS seq_a",
            "b.doc_id AS doc_id_b",
            "b.seq AS seq_b",
            "least(running.end, starting.end) - start AS overlap_minutes",
        )
    )


def find_conflict_groups(lessons: DataFrame, documents: DataFrame) -> DataFrame:
    """Group `documents` connected by conflicts, labelling each group with its smallest `doc_id`.

    Conflicting pairs are not enumerated. All lessons in a contiguous run of overlaps are
    transitively connected, so each document only needs an edge to the run's anchor document.
    """
    assignments = _explode_resources(lessons)
    intervals = assignments.groupBy(*RESOURCE_DAY_KEYS, "start").agg(
        F.max("end").alias("end"), F.min("doc_id").alias("doc_id")
    )
    anchor = F.min("doc_id").over(Window.partitionBy(*RESOURCE_DAY_KEYS, "run_start"))
    # Back-to-back lessons do not conflict: a run requires an overlap of at least one minute.
    anchors = label_runs(intervals, RESOURCE_DAY_KEYS, max_gap=-1).select(
        *RESOURCE_DAY_KEYS, "start", anchor.alias("anchor")
    )
    edges = skew_join(assignments, anchors, [*RESOURCE_DAY_KEYS, "start"]).selectExpr(
        "struct(site_id, doc_id) AS src", "struct(site_id, anchor AS doc_id) AS dst"
    )
    components = connected_components(edges).select(
        "node.*", "component", "component_size"
    )
    return documents.join(components, list(DOCUMENT_KEYS), "left").selectExpr(
        *DOCUMENT_KEYS,
        "coalesce(component.doc_id, doc_id) AS group_doc_id",
        "coalesce(component_size, 1) AS group_size",
    )


def compute_teacher_workload(lessons: DataFrame) -> DataFrame:
    """Compute monthly lesson counts, planned minutes and busy minutes (overlaps merged) per teacher."""
    teacher_month_keys = ["site_id", "teacher", "month_start"]
    teacher_lessons = materialize(
        get_scheduled_lessons(lessons)
        .filter("teacher != ''")
        .withColumn("month_start", F.trunc("day", "month"))
        .drop("location", "seq")
    )
    planned_totals = teacher_lessons.groupBy(*teacher_month_keys).agg(
        F.count("*").alias("n_lessons"),
        F.count_if(F.col("affiliation") == EXTERNAL_AFFILIATION).alias(
            "n_guest_lessons"
        ),
        F.count_distinct("doc_id").alias("n_documents"),
        F.expr("sum(end - start) AS planned_minutes"),
    )
    intervals = teacher_lessons.groupBy(*teacher_month_keys, "day", "start").agg(
        F.max("end").alias("end")
    )
    busy_totals = (
        label_runs(intervals, [*teacher_month_keys, "day"], max_gap=0)
        .groupBy(*teacher_month_keys, "day", "run_start")
        .agg(F.max("end").alias("run_end"))
        .groupBy(*teacher_month_keys)
        .agg(F.expr("sum(run_end - run_start) AS busy_minutes"))
    )
    return planned_totals.join(busy_totals, teacher_month_keys)


def find_ledger_gaps(
    lessons: DataFrame, booked_rooms: DataFrame, site_days: DataFrame
) -> DataFrame:
    """Find rooms with lessons but no ledger booking, on days with a readable ledger."""
    room_day_keys = ["site_id", "day", "room"]
    required_rooms = (
        get_dated_lessons(lessons, "location")
        .withColumns(
            {"day": F.to_date("start_ts"), "room": extract_room_number("location")}
        )
        .filter("day IS NOT NULL AND room IS NOT NULL")
        .groupBy(*room_day_keys)
        .agg(
            F.count("*").alias("n_lessons"),
            F.count_distinct("doc_id").alias("n_documents"),
            F.min("start_ts").alias("first_start"),
        )
    )
    on_ledger_days = skew_join(
        required_rooms, site_days.filter("ledger_ok"), room_day_keys[:2], "left_semi"
    )
    return on_ledger_days.join(
        booked_rooms.filter("source = 'ledger'"), room_day_keys, "left_anti"
    )

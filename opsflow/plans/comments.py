"""Queries on raw responses from the video comment service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsflow.jobs.comments import export_comments
from opsflow.operators import comments, discussions
from opsflow.scratch import materialize, new_scratch_path
from opsflow.sinks.comment_csv import append_comments, read_comments
from opsflow.sources.tables import read_table, read_tables, get_table_paths
from opsflow.streaming.comments import (
    REPLY_LIST_SCHEMA,
    CommentExport,
    LatestComments,
    ThreadExport,
)
from opsflow.streaming.runner import load_in_batches, replay, replay_tables


def _load_pages(
    spark: SparkSession, data_dir: str, with_items: bool = True
) -> DataFrame:
    return comments.validate_pages(
        read_table(spark, data_dir, "comment_pages"), with_items
    )


def _load_reply_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.get_latest_reply_lists(read_table(spark, data_dir, "reply_pages"))


def _load_distinct_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.deduplicate_comments(
        comments.extract_root_comments(_load_pages(spark, data_dir))
    )


def _load_distinct_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.attach_replies(
        _load_distinct_roots(spark, data_dir), _load_reply_lists(spark, data_dir)
    )


def comment_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the comment threads of every resolved video to a CSV export and return them."""
    input_paths = get_table_paths(
        data_dir, "video_lookups", "comment_pages", "reply_pages"
    )
    return export_comments(
        spark, *input_paths, new_scratch_path(spark, "comment_export_job")
    )


def video_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each public video key to its numeric ID or a failure reason."""
    return comments.resolve_videos(read_table(spark, data_dir, "video_lookups"))


def comment_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every comment page, since an invalid page silently truncates its video's export."""
    return _load_pages(spark, data_dir, with_items=False).drop("fetched_at")


def comment_page_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each video's valid pages up to the first gap, with running totals and comment limit."""
    return comments.get_contiguous_pages(_load_pages(spark, data_dir, with_items=False))


def comment_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the root comments from valid pages and flag duplicates."""
    return comments.flag_duplicate_comments(
        comments.extract_root_comments(_load_pages(spark, data_dir))
    )


def comment_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of replies to each root comment, one row per reply."""
    return comments.explode_replies(_load_reply_lists(spark, data_dir))


def comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root comment with its replies nested in response order."""
    roots = comment_roots(spark, data_dir)
    return comments.attach_replies(roots, _load_reply_lists(spark, data_dir)).drop(
        "reply_status"
    )


def comment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's export totals, stop reason and position to resume fetching from."""
    videos = comments.get_resolved_video_ids(video_resolve(spark, data_dir))
    export_pages = comments.select_export_pages(
        _load_pages(spark, data_dir, with_items=False), videos
    )
    return comments.compute_export_totals(export_pages, videos)


def comment_csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each video's newest page to a CSV export, then the rest, and read the result back."""
    videos = comments.get_resolved_video_ids(video_resolve(spark, data_dir))
    export_pages = comments.select_export_pages(_load_pages(spark, data_dir), videos)
    export = materialize(
        comments.build_export_rows(export_pages, _load_reply_lists(spark, data_dir))
    )
    output_dir = new_scratch_path(spark, "comment_csv_append")
    append_comments(export.filter("page_no = 1"), output_dir)
    append_comments(export.filter("page_no > 1"), output_dir)
    return read_comments(spark, output_dir)


def comment_reply_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find threads that have missing replies and need to be refetched."""
    return comments.find_incomplete_threads(_load_distinct_threads(spark, data_dir))


def comment_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched comments in batches and return the latest stored state of each."""
    job = LatestComments(spark, new_scratch_path(spark, "comment_latest_upsert"))
    return load_in_batches(job, read_table(spark, data_dir, job.source))


def stream_comment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the pages and return the stored comment export with running totals."""
    side_inputs = get_table_paths(data_dir, "video_lookups", "reply_pages")
    job = CommentExport(
        spark, new_scratch_path(spark, "stream_comment_export"), *side_inputs
    )
    return replay(job, read_table(spark, data_dir, job.source))


def stream_reply_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream lookups, pages and replies together and return the stored comment export."""
    job = ThreadExport(spark, new_scratch_path(spark, "stream_reply_export"))
    export = replay_tables(job, *read_tables(spark, data_dir, *job.sources))
    parsed = export.withColumn(
        "replies_json", F.from_json("replies_json", REPLY_LIST_SCHEMA)
    )
    return parsed.withColumnRenamed("replies_json", "replies")


def comment_top_liked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's ten most liked comments with their reply counts."""
    top_comments = discussions.get_most_liked_comments(
        _load_distinct_roots(spark, data_dir)
    )
    return comments.attach_replies(
        top_comments, _load_reply_lists(spark, data_dir)
    ).select(
        "video_id", "rank_no", "rpid", "user_name", "content", "like_count", "n_replies"
    )


def comment_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate comment activity per video and day."""
    return discussions.aggregate_daily_activity(_load_distinct_threads(spark, data_dir))


def comment_undated_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each video's posts that lack a valid timestamp and are excluded from daily metrics."""
    return discussions.count_undated_posts(_load_distinct_threads(spark, data_dir))


def commenter_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, videos, likes and replies received per commenter."""
    return discussions.aggregate_commenter_activity(
        _load_distinct_threads(spark, data_dir)
    )


def commenter_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct commenters per video and overall."""
    return discussions.estimate_reach(_load_distinct_threads(spark, data_dir))


def commenter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group commenters into connected components of the reply graph."""
    return discussions.find_commenter_groups(_load_distinct_threads(spark, data_dir))


def commenter_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each commenter's influence from the replies they receive and who wrote them."""
    return discussions.compute_commenter_influence(
        _load_distinct_threads(spark, data_dir)
    )

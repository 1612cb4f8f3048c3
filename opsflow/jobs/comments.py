"""Batch job that exports comment threads from landed API responses to CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from opsflow.operators import comments
from opsflow.operators.comments import COMMENT_LIMIT, REPLIES_PER_THREAD
from opsflow.operators.relational import skew_join
from opsflow.scratch import materialize
from opsflow.sinks.comment_csv import append_comments
from opsflow.sinks.tables import write_tables
from opsflow.sources.tables import read_parquet


def export_comments(
    spark: SparkSession,
    video_lookups: str,
    comment_pages: str,
    reply_pages: str,
    output: str,
    time_zone: str = "UTC",
    limit: int = COMMENT_LIMIT,
    folder_per_video: bool = False,
    replies_per_thread: int = REPLIES_PER_THREAD,
    video_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Append each resolved video's comment threads to a CSV export.

    Exports each video's pages in full and in order, until a page is missing, empty or invalid, or
    `limit` comments are reached. Appends files to `csv`. Overwrites `threads` with the same rows,
    `totals` with each video's count and stop reason, and `unresolved_keys`. If `video_keys` is set,
    only those videos are exported.
    """
    lookups = read_parquet(spark, video_lookups, "video_lookups")
    resolved = materialize(
        comments.resolve_videos(comments.filter_lookups(lookups, video_keys))
    )
    videos = comments.get_resolved_video_ids(resolved)

    def read_pages(path: str, table: str) -> DataFrame:
        return skew_join(
            read_parquet(spark, path, table), videos, ["video_id"], "left_semi"
        )

    pages = comments.validate_pages(read_pages(comment_pages, "comment_pages"))
    export_pages = materialize(comments.select_export_pages(pages, videos, limit))
    replies = comments.get_latest_reply_lists(
        read_pages(reply_pages, "reply_pages"), time_zone, replies_per_thread
    )
    threads = write_tables(
        output,
        threads=comments.build_export_rows(export_pages, replies, time_zone).drop(
            "running_total"
        ),
        totals=comments.compute_export_totals(export_pages, videos, limit),
        unresolved_keys=resolved.filter("status != 'ok'").drop("video_id"),
    )["threads"]
    append_comments(threads, f"{output}/csv", folder_per_video)
    return threads

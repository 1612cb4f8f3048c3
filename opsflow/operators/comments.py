"""Build comment threads and their export from raw API responses.

A page may be fetched many times. The latest fetch is used even if an earlier one was more complete,
because it is the service's most recent response. Responses are decoded in the scan stage, so only
typed items are shuffled, never raw bodies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsflow.functions.times import format_epoch
from opsflow.operators.ordering import PrefixSum, preceding_rows_window, prefix_scan
from opsflow.operators.relational import latest, skew_join
from opsflow.sources.responses import (
    REPLY_FIELDS,
    ROOT_FIELDS,
    decode_lookups,
    decode_pages,
)

COMMENT_LIMIT = 10_000
REPLIES_PER_THREAD = 20
PAGES_PER_BLOCK = 4096

FETCH_ORDER = ["fetched_at", "fetch_id"]
PAGE_KEYS = ["video_id", "page_no"]
POSITION_KEYS = [*PAGE_KEYS, "pos"]
COMMENT_KEYS = ["video_id", "rpid"]


def filter_lookups(lookups: DataFrame, video_keys: Sequence[str] | None) -> DataFrame:
    """Filter lookups to `video_keys`, or return all lookups if it is None."""
    return (
        lookups
        if video_keys is None
        else lookups.filter(F.col("video_key").isin([*video_keys]))
    )


def resolve_videos(lookups: DataFrame) -> DataFrame:
    """Resolve each public video key to a `status` and a `video_id` or API error `message`."""
    return latest(decode_lookups(lookups), ["video_key"], FETCH_ORDER).drop(
        *FETCH_ORDER
    )


def get_resolved_video_ids(resolved: DataFrame) -> DataFrame:
    """Return the distinct video ids found by `resolve_videos`."""
    return resolved.filter("status = 'ok'").select("video_id").distinct()


def validate_pages(comment_pages: DataFrame, with_items: bool = True) -> DataFrame:
    """Return the latest fetch of each root comment page, with `status`, `n_items` and `items`."""
    fetches = decode_pages(comment_pages, ROOT_FIELDS)
    return get_latest_pages(fetches if with_items else fetches.drop("items"))


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Deduplicate decoded fetches, keeping the latest for each page."""
    return latest(fetches, PAGE_KEYS, FETCH_ORDER)


def get_contiguous_pages(
    pages: DataFrame, limit: int = COMMENT_LIMIT, pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return each video's contiguous valid pages from page 1, with a running total of comments.

    A page is `exported` if fewer than `limit` comments precede it.
    """
    valid_pages = pages.filter("status = 'ok' AND page_no >= 1").select(
        *PAGE_KEYS, "n_items"
    )
    with_prefix_sums = prefix_scan(
        valid_pages,
        ["video_id"],
        ["page_no"],
        block=F.expr(f"page_no div {pages_per_block}"),
        pages_before=PrefixSum(F.lit(1)),
        items_before=PrefixSum(F.col("n_items")),
    )
    return with_prefix_sums.filter("pages_before = page_no - 1").selectExpr(
        *PAGE_KEYS,
        "n_items",
        "items_before + n_items AS running_total",
        f"items_before < {limit} AS exported",
    )


def select_export_pages(
    pages: DataFrame, videos: DataFrame, limit: int = COMMENT_LIMIT
) -> DataFrame:
    """Select the valid pages to export for `videos`, plus any invalid page that ends an export.

    A valid page has at least one comment, so an export never goes past page `limit`. This bounds
    the window partition size for every video.
    """
    preceding_window = preceding_rows_window(["video_id"], ["page_no"])
    items_before = F.coalesce(F.sum("n_items").over(preceding_window), F.lit(0))
    return (
        pages.filter(f"page_no BETWEEN 1 AND {limit}")
        .join(videos, "video_id", "left_semi")
        .withColumns(
            {
                "good_before": F.expr("count(nullif(n_items, 0))").over(
                    preceding_window
                ),
                "running_total": items_before + F.col("n_items"),
            }
        )
        .filter(f"good_before = page_no - 1 AND running_total - n_items < {limit}")
        .drop("good_before")
    )


def compute_export_totals(
    export_pages: DataFrame, videos: DataFrame, limit: int = COMMENT_LIMIT
) -> DataFrame:
    """Compute each video's exported page and comment counts, stop reason and next page to fetch."""
    totals = export_pages.groupBy("video_id").agg(
        F.expr("count_if(status = 'ok') AS n_pages"),
        F.expr("sum(n_items) AS n_comments"),
        F.expr("max(nullif(status, 'ok')) AS stop_reason"),
    )
    stop_reason = f"IF(n_comments >= {limit}, 'limit', coalesce(stop_reason, 'absent'))"
    resume_page = "IF(stop_reason IN ('limit', 'empty'), NULL, n_pages + 1)"
    return (
        videos.join(totals, "video_id", "left")
        .fillna(0, ["n_pages", "n_comments"])
        .withColumn("stop_reason", F.expr(stop_reason))
        .withColumn("resume_page", F.expr(resume_page))
    )


def extract_root_comments(
    pages: DataFrame, *passthrough_cols: str, time_zone: str = "UTC"
) -> DataFrame:
    """Explode valid pages into one row per comment, with its position and `passthrough_cols`."""
    items = pages.select(
        *PAGE_KEYS, *passthrough_cols, F.posexplode("items").alias("offset", "item")
    )
    return items.select(
        *PAGE_KEYS,
        F.expr("offset + 1L AS pos"),
        "item.rpid",
        "item.user_name",
        "item.content",
        "item.like_count",
        format_epoch(F.col("item.ctime"), time_zone).alias("time_text"),
        "item.declared_count",
        *passthrough_cols,
    )


def flag_duplicate_comments(root_comments: DataFrame) -> DataFrame:
    """Add `is_repeat` to flag duplicates, which occur when new comments shift the pagination.

    The join key is the position, which is unique, rather than the id, which can repeat on any page.
    """
    position = F.struct(*POSITION_KEYS)
    first_positions = (
        root_comments.groupBy(*COMMENT_KEYS)
        .agg(F.min(position).alias("first"))
        .select("first")
    )
    return (
        root_comments.join(first_positions, position == F.col("first"), "left")
        .withColumn("is_repeat", F.expr("rpid IS NOT NULL AND first IS NULL"))
        .drop("first")
    )


def deduplicate_comments(root_comments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each comment. Comments with a null id are all kept."""
    surrogate_key = F.expr(
        "IF(rpid IS NULL, struct(page_no, pos), NULL) AS stand_in_id"
    )
    first_occurrence = F.min_by(
        F.struct(*root_comments.columns), F.struct("page_no", "pos")
    ).alias("first")
    return (
        root_comments.groupBy(*COMMENT_KEYS, surrogate_key)
        .agg(first_occurrence)
        .select("first.*")
    )


def get_latest_reply_lists(
    reply_pages: DataFrame,
    time_zone: str = "UTC",
    max_replies: int = REPLIES_PER_THREAD,
) -> DataFrame:
    """Return the latest `reply_status` and `replies` of each root comment's first reply page."""
    fetches = decode_reply_fetches(reply_pages, time_zone, max_replies)
    return latest(fetches, COMMENT_KEYS, FETCH_ORDER).drop(*FETCH_ORDER)


def decode_reply_fetches(
    reply_pages: DataFrame, time_zone: str, max_replies: int
) -> DataFrame:
    """Decode each fetch of reply page 1 into `reply_status` and up to `max_replies` `replies`."""

    def to_reply_struct(item: Column) -> Column:
        return F.struct(
            item["user_name"].alias("user"),
            item["content"].alias("content"),
            item["like_count"].alias("like_count"),
            format_epoch(item["ctime"], time_zone).alias("time"),
        )

    return decode_pages(reply_pages.filter("page_no = 1"), REPLY_FIELDS).select(
        "video_id",
        F.col("root_rpid").alias("rpid"),
        *FETCH_ORDER,
        F.col("status").alias("reply_status"),
        F.transform(F.slice("items", 1, max_replies), to_reply_struct).alias("replies"),
    )


def explode_replies(reply_lists: DataFrame) -> DataFrame:
    """Explode the output of `get_latest_reply_lists` into one row per reply."""
    return reply_lists.selectExpr(
        "*", "posexplode(replies) AS (offset, reply)"
    ).selectExpr(
        "video_id",
        "rpid AS root_rpid",
        "offset + 1L AS pos",
        "reply.user AS user_name",
        "reply.content",
        "reply.like_count",
        "reply.time AS time_text",
    )


def attach_replies(root_comments: DataFrame, reply_lists: DataFrame) -> DataFrame:
    """Add `reply_status`, `n_replies` and `replies` (empty unless `declared_count` is positive)."""
    replies_sql = "coalesce(IF(declared_count > 0, replies, NULL), array())"
    return skew_join(root_comments, reply_lists, COMMENT_KEYS, "left").selectExpr(
        *root_comments.columns,
        "reply_status",
        f"bigint(size({replies_sql})) AS n_replies",
        f"{replies_sql} AS replies",
    )


def build_export_rows(
    export_pages: DataFrame, reply_lists: DataFrame, time_zone: str = "UTC"
) -> DataFrame:
    """Build one row per root comment from `select_export_pages` output, with replies as JSON."""
    root_comments = extract_root_comments(
        export_pages, "running_total", time_zone=time_zone
    )
    return attach_replies(root_comments, reply_lists).select(
        *POSITION_KEYS,
        "user_name",
        "content",
        "like_count",
        "time_text",
        "n_replies",
        F.to_json("replies", {"ignoreNullFields": "false"}).alias("replies_json"),
        "running_total",
    )


def find_incomplete_threads(threads: DataFrame) -> DataFrame:
    """Return the threads with fewer replies than their `declared_count`, along with the `cause`."""
    cause = f"""CASE WHEN reply_status IS NULL THEN 'absent'
                     WHEN reply_status NOT IN ('ok', 'empty') THEN 'failed'
                     WHEN n_replies = {REPLIES_PER_THREAD} THEN 'limit'
                     ELSE 'fewer' END"""
    return threads.filter("rpid IS NOT NULL AND n_replies < declared_count").selectExpr(
        *COMMENT_KEYS,
        "declared_count",
        "n_replies",
        "declared_count - n_replies AS n_missing",
        f"{cause} AS cause",
    )

"""Video and user metrics from comment threads. Comments must already be deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsflow.functions.sketches import estimate_distinct_names, build_name_sketch
from opsflow.operators.graphs import connected_components, page_rank


def flatten_threads(threads: DataFrame) -> DataFrame:
    """Flatten threads to one row per root comment or reply."""
    root_sql = "struct(true AS is_root, user_name, like_count, time_text, n_replies AS n_received)"
    reply_sql = """struct(false AS is_root, reply.user AS user_name, reply.like_count AS like_count,
                      reply.time AS time_text, 0L AS n_received)"""
    return threads.selectExpr(
        "video_id",
        f"inline(concat(array({root_sql}), transform(replies, reply -> {reply_sql})))",
    )


def _counts_by_kind() -> list[Column]:
    return [
        F.expr("count_if(is_root) AS n_roots"),
        F.expr("count_if(NOT is_root) AS n_replies"),
    ]


def get_most_liked_comments(root_comments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each video's `top_n` comments by likes, with `rank_no`; ties go to the earlier position.

    Spark applies the limit per task before the shuffle, so even a popular video shuffles few rows.
    """
    rank_window = Window.partitionBy("video_id").orderBy(
        F.desc("like_count"), "page_no", "pos"
    )
    with_like_counts = root_comments.filter("like_count IS NOT NULL")
    ranked = with_like_counts.withColumn(
        "rank_no", F.row_number().over(rank_window)
    ).filter(f"rank_no <= {top_n}")
    return ranked.withColumn("rank_no", F.col("rank_no").cast("bigint"))


def aggregate_daily_activity(threads: DataFrame) -> DataFrame:
    """Count new comments, new replies, distinct users and cumulative posts per video and day."""
    cumulative_window = Window.partitionBy("video_id").orderBy("day")
    return (
        flatten_threads(threads)
        .filter("time_text IS NOT NULL")
        .groupBy("video_id", F.col("time_text").cast("date").alias("day"))
        .agg(*_counts_by_kind(), F.count_distinct("user_name").alias("n_users"))
        .withColumn(
            "running_posts", F.expr("sum(n_roots + n_replies)").over(cumulative_window)
        )
    )


def count_undated_posts(threads: DataFrame) -> DataFrame:
    """Count each video's undated posts, which `aggregate_daily_activity` excludes.

    Their timestamp is null or outside the years 1 to 9999.
    """
    return (
        flatten_threads(threads)
        .filter("time_text IS NULL")
        .groupBy("video_id")
        .agg(*_counts_by_kind())
    )


def aggregate_commenter_activity(threads: DataFrame) -> DataFrame:
    """Count each user's comments, replies, distinct videos, and likes and replies received."""
    return (
        flatten_threads(threads)
        .filter("user_name IS NOT NULL")
        .groupBy("user_name")
        .agg(
            *_counts_by_kind(),
            F.count_distinct("video_id").alias("n_videos"),
            F.expr("sum(coalesce(like_count, 0)) AS n_likes"),
            F.sum("n_received").alias("n_received"),
        )
    )


def estimate_reach(threads: DataFrame) -> DataFrame:
    """Count posts and estimate distinct users per video, plus a total row with a null `video_id`."""
    sketches = (
        flatten_threads(threads)
        .groupBy("video_id")
        .agg(
            F.count("*").alias("n_posts"), build_name_sketch("user_name").alias("users")
        )
    )
    per_video = sketches.select(
        "video_id", "n_posts", F.hll_sketch_estimate("users").alias("approx_users")
    )
    overall = sketches.agg(
        F.expr("coalesce(sum(n_posts), 0) AS n_posts"),
        estimate_distinct_names("users").alias("approx_users"),
    )
    return per_video.unionByName(overall, allowMissingColumns=True)


def build_reply_edges(threads: DataFrame) -> DataFrame:
    """Build one edge per reply, from replier to comment author. Skip self-replies and null users."""
    edges = threads.selectExpr("explode(replies.user) AS src", "user_name AS dst")
    return edges.filter("src != dst")


def find_commenter_groups(threads: DataFrame) -> DataFrame:
    """Find the reply graph's connected components, each labelled with its smallest user name."""
    return connected_components(build_reply_edges(threads)).selectExpr(
        "node AS user_name", "component AS group_name", "component_size AS group_size"
    )


def compute_commenter_influence(threads: DataFrame) -> DataFrame:
    """Compute the replies received and PageRank score of each user in the reply graph."""
    scores = page_rank(build_reply_edges(threads))
    return scores.selectExpr("node AS user_name", "n_in AS n_received", "score")

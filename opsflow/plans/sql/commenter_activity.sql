-- uses: comment_posts
SELECT user_name, count(*) FILTER (is_root) AS n_roots, count(*) FILTER (NOT is_root) AS n_replies,
       count(DISTINCT video_id) AS n_videos, coalesce(sum(like_count), 0)::BIGINT AS n_likes,
       sum(n_received)::BIGINT AS n_received
FROM comment_posts
WHERE user_name IS NOT NULL
GROUP BY user_name

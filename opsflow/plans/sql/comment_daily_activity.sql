-- uses: comment_posts
SELECT video_id, day, count(*) FILTER (is_root) AS n_roots,
       count(*) FILTER (NOT is_root) AS n_replies, count(DISTINCT user_name) AS n_users,
       (sum(count(*)) OVER (PARTITION BY video_id ORDER BY day))::BIGINT AS running_posts
FROM (SELECT *, time_text::TIMESTAMP::DATE AS day FROM comment_posts WHERE time_text IS NOT NULL)
GROUP BY video_id, day

-- uses: comment_posts
SELECT video_id, count(*) FILTER (is_root) AS n_roots, count(*) FILTER (NOT is_root) AS n_replies
FROM comment_posts
WHERE time_text IS NULL
GROUP BY video_id

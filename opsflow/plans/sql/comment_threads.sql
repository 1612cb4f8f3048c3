-- uses: comment_roots, comment_replies
WITH lists AS (
    SELECT video_id, root_rpid,
           list({'user': user_name, 'content': content, 'like_count': like_count, 'time': time_text}
                ORDER BY pos) AS replies
    FROM comment_replies
    GROUP BY ALL
)
SELECT root.*, coalesce(len(replies), 0) AS n_replies, coalesce(replies, []) AS replies
FROM comment_roots root LEFT JOIN lists
    ON lists.video_id = root.video_id AND root_rpid = if(declared_count > 0, rpid, NULL)

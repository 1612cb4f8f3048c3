-- Every root comment, once, and each of its replies.
-- uses: comment_threads
SELECT video_id, true AS is_root, user_name, like_count, time_text, n_replies AS n_received,
       NULL AS answered_user
FROM comment_threads
WHERE NOT is_repeat
UNION ALL
SELECT video_id, false, reply.user, reply.like_count, reply.time, 0, user_name
FROM (SELECT video_id, user_name, unnest(replies) AS reply FROM comment_threads WHERE NOT is_repeat)

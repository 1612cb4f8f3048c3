-- uses: comment_threads, comment_page_walk, video_resolve
SELECT video_id, page_no, pos, user_name, content, like_count, time_text, n_replies,
       to_json(replies)::VARCHAR AS replies_json, running_total
FROM comment_threads JOIN comment_page_walk USING (video_id, page_no)
WHERE exported AND video_id IN (SELECT video_id FROM video_resolve)

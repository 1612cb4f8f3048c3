-- The export as it reads back from CSV, where an empty field is null.
-- uses: comment_export, comment_threads
SELECT nullif(user_name, '') AS user_name, nullif(content, '') AS content, like_count, time_text,
       n_replies, replies
FROM comment_threads SEMI JOIN comment_export USING (video_id, page_no, pos)

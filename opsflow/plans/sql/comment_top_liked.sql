-- uses: comment_threads
SELECT video_id,
       row_number() OVER (PARTITION BY video_id ORDER BY like_count DESC, page_no, pos) AS rank_no,
       rpid, user_name, content, like_count, n_replies
FROM comment_threads
WHERE NOT is_repeat AND like_count IS NOT NULL
QUALIFY rank_no <= 10

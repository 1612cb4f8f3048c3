-- uses: comment_threads, judged_fetches
WITH first_pages AS (
    SELECT video_id, root_rpid AS rpid, status FROM judged_fetches WHERE is_latest AND page_no = 1
)
SELECT video_id, rpid, declared_count, n_replies, declared_count - n_replies AS n_missing,
       CASE WHEN status IS NULL THEN 'absent'
            WHEN status NOT IN ('ok', 'empty') THEN 'failed'
            WHEN n_replies = 20 THEN 'limit' ELSE 'fewer' END AS cause
FROM comment_threads LEFT JOIN first_pages USING (video_id, rpid)
WHERE rpid IS NOT NULL AND NOT is_repeat AND n_replies < declared_count

-- uses: video_resolve, comment_page_walk, comment_page_check
WITH totals AS (
    SELECT video_id, count(page_no) AS n_pages, coalesce(sum(n_items), 0)::BIGINT AS n_comments,
           count(page_no) + 1 AS page_no
    FROM (SELECT DISTINCT video_id FROM video_resolve WHERE status = 'ok')
    LEFT JOIN (SELECT * FROM comment_page_walk WHERE exported) USING (video_id)
    GROUP BY video_id
)
SELECT video_id, n_pages, n_comments,
       if(n_comments >= 10000, 'limit', coalesce(status, 'absent')) AS stop_reason,
       if(stop_reason IN ('limit', 'empty'), NULL, page_no) AS resume_page
FROM totals LEFT JOIN comment_page_check USING (video_id, page_no)

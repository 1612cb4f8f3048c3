-- uses: comment_page_check
WITH RECURSIVE walk AS (
    SELECT video_id, page_no, n_items, n_items AS running_total
    FROM comment_page_check
    WHERE page_no = 1 AND status = 'ok'
    UNION ALL
    SELECT page.video_id, page.page_no, page.n_items, walk.running_total + page.n_items
    FROM walk JOIN comment_page_check page
        ON page.video_id = walk.video_id AND page.page_no = walk.page_no + 1
    WHERE page.status = 'ok'
)
SELECT *, running_total - n_items < 10000 AS exported FROM walk

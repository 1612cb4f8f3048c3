-- uses: judged_fetches
SELECT video_id, page_no, fetch_id, status, if(status = 'ok', len(items), 0) AS n_items
FROM judged_fetches
WHERE of_roots AND is_latest

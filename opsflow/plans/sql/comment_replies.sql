-- uses: fetched_items
SELECT video_id, root_rpid, pos, user_name, content, like_count, time_text
FROM fetched_items
WHERE NOT of_roots AND is_latest AND page_no = 1 AND pos <= 20

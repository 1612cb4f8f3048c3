-- uses: fetched_items
SELECT video_id, page_no, pos, rpid, user_name, content, like_count, time_text, declared_count,
       rpid IS NOT NULL AND row_number() OVER (PARTITION BY video_id, rpid ORDER BY page_no, pos) > 1
           AS is_repeat
FROM fetched_items
WHERE of_roots AND is_latest

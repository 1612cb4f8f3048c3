-- Every fetch of a page of comments or of replies, with its status and its items as JSON.
WITH fetches AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc, root_rpid IS NULL AS of_roots
    FROM (SELECT DISTINCT * FROM comment_pages UNION ALL BY NAME SELECT DISTINCT * FROM reply_pages)
), opened AS (
    SELECT *, json_extract(doc, '$.data.replies[*]') AS items,
           if(of_roots, ['like', 'ctime', 'rpid', 'count'], ['like', 'ctime']) AS number_keys
    FROM fetches
), checked AS (
    SELECT *, list_bool_and(list_transform(items, lambda item: coalesce(
               json_type(item, '$.member.uname') IN ('VARCHAR', 'NULL')
               AND json_type(item, '$.content.message') IN ('VARCHAR', 'NULL')
               AND NOT (of_roots AND json_type(item, '$.count') = 'NULL')
               AND number_keys = list_filter(number_keys, lambda key:
                   json_type(item, key) = 'NULL'
                   OR (json_type(item, key) IN ('BIGINT', 'UBIGINT')
                       AND TRY_CAST(json_extract_string(item, key) AS BIGINT) IS NOT NULL)),
               false))) AS items_are_good
    FROM opened
)
SELECT of_roots, fetch_id, fetched_at, video_id, root_rpid, page_no, items,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
            WHEN coalesce((doc -> '$.data.replies')::VARCHAR, 'null') IN ('null', '[]') THEN 'empty'
            WHEN items_are_good THEN 'ok' ELSE 'bad_item' END AS status,
       row_number() OVER (
           PARTITION BY video_id, root_rpid, page_no ORDER BY fetched_at DESC, fetch_id DESC
       ) = 1 AS is_latest
FROM checked

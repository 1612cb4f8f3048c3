SELECT video_key,
       CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN TRY_CAST((doc -> 'code')::VARCHAR AS DOUBLE) IS DISTINCT FROM 0 THEN 'refused'
            WHEN json_type(doc, '$.data.aid') IN ('BIGINT', 'UBIGINT')
                 AND TRY_CAST(doc ->> '$.data.aid' AS BIGINT) != 0 THEN 'ok'
            ELSE 'no_id' END AS status,
       if(status = 'ok', TRY_CAST(doc ->> '$.data.aid' AS BIGINT), NULL) AS video_id,
       if(status = 'refused',
          if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', '未知错误'), NULL) AS message
FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM video_lookups)
QUALIFY row_number() OVER (PARTITION BY video_key ORDER BY fetched_at DESC, fetch_id DESC) = 1

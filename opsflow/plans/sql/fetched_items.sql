-- One typed row per item of every good fetch.
-- uses: judged_fetches
SELECT * EXCLUDE (item),
       TRY_CAST(item ->> 'rpid' AS BIGINT) AS rpid,
       item ->> '$.member.uname' AS user_name,
       item ->> '$.content.message' AS content,
       TRY_CAST(item ->> 'like' AS BIGINT) AS like_count,
       strftime(make_timestamp(TRY_CAST(item ->> 'ctime' AS BIGINT) * 1000000), '%Y-%m-%d %H:%M:%S')
           AS time_text,
       TRY_CAST(item ->> 'count' AS BIGINT) AS declared_count
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(1, len(items) + 1)) AS pos
    FROM judged_fetches
    WHERE status = 'ok'
)

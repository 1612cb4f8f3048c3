WITH names AS (
    SELECT site_id, user_name, count(*) AS n_logins,
           lower(array_to_string(list_transform(
               regexp_extract_all(user_name, '[^\s\p{Z}\x0b\x1c-\x1f\x85]'),
               lambda c: if(c BETWEEN '！' AND '～', chr(unicode(c) - unicode('！') + unicode('!')), c)
           ), '')) AS spelling
    FROM login_log
    WHERE user_name IS NOT NULL
    GROUP BY site_id, user_name
)
SELECT site_id, user_name, n_logins,
       first(user_name) OVER (alike ORDER BY n_logins DESC, user_name) AS usual_name,
       (sum(n_logins) OVER alike)::BIGINT AS n_all_spellings
FROM names
WINDOW alike AS (PARTITION BY site_id, spelling)
QUALIFY user_name != usual_name

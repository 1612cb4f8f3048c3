-- uses: cells_by_role, timetable_rejects
WITH read AS (
    SELECT site_id, doc_id, seq,
           regexp_extract(
               content, '(\p{Nd}{1,2}[:：]\p{Nd}{2})[-—～至](\p{Nd}{1,2}[:：]\p{Nd}{2})', ['a', 'b']
           ) AS written,
           CASE WHEN slot_text LIKE '%上午%' OR slot_text LIKE '%早%' THEN ['9:00', '11:00']
                WHEN slot_text LIKE '%午%' THEN ['14:00', '16:00']
                WHEN slot_text LIKE '%晚%' OR slot_text LIKE '%夜%' THEN ['18:00', '20:00']
           END AS implied,
           regexp_replace(
               content, '\p{Nd}{1,2}[:：]\p{Nd}{2}[-—～至]\p{Nd}{1,2}[:：]\p{Nd}{2}', '', 'g'
           ) AS rest
    FROM cells_by_role ANTI JOIN timetable_rejects USING (site_id, doc_id)
)
SELECT site_id, doc_id, seq,
       coalesce(nullif(
           regexp_replace(rest, '^[\s\p{Z}\x0b\x1c-\x1f\x85]+|[\s\p{Z}\x0b\x1c-\x1f\x85]+$', '', 'g'), ''
       ), '未命名课程') AS course_name,
       coalesce(nullif(replace(written.a, '：', ':'), ''), implied[1], '9:00') AS start_clock,
       coalesce(nullif(replace(written.b, '：', ':'), ''), implied[2], '11:00') AS end_clock,
       CASE WHEN written.a != '' THEN 'content'
            WHEN implied IS NOT NULL THEN 'slot' ELSE 'default' END AS time_source
FROM read

-- The free-text detail is left out.
-- uses: filled_rows, timetable_stitch, timetable_header_map, cells_by_role
WITH required AS (
    SELECT site_id, doc_id, unnest(range(6)) AS place,
           unnest(['date_text', 'slot_text', 'content', 'teacher', 'title', 'location']) AS role,
           unnest(['日期', '时间', '内容', '主讲人', '职务职称', '上课地点']) AS column_name
    FROM (SELECT DISTINCT site_id, doc_id FROM doc_rows)
), matches AS (
    SELECT site_id, doc_id, place, column_name, count(col_no) AS n
    FROM required LEFT JOIN timetable_header_map USING (site_id, doc_id, role)
    GROUP BY ALL
), faults (site_id, doc_id, priority, reason, column_name) AS (
    SELECT site_id, doc_id, 10, 'width_mismatch', NULL
    FROM filled_rows
    WHERE len(cells) > len(header) OR (opens_table AND len(cells) != len(header))
    UNION ALL
    SELECT site_id, doc_id, 20, 'no_rows', NULL
    FROM doc_rows ANTI JOIN timetable_stitch USING (site_id, doc_id)
    UNION ALL
    SELECT site_id, doc_id, 30 + place, 'missing_column', column_name FROM matches WHERE n = 0
    UNION ALL
    SELECT site_id, doc_id, 40 + place, 'ambiguous_column', column_name FROM matches WHERE n > 1
    UNION ALL
    SELECT site_id, doc_id, 50, 'no_month', NULL
    FROM cells_by_role
    GROUP BY site_id, doc_id
    HAVING NOT bool_or(regexp_matches(date_text, '\p{Nd}月'))
)
SELECT site_id, doc_id, reason, column_name
FROM faults
QUALIFY row_number() OVER (PARTITION BY site_id, doc_id ORDER BY priority) = 1

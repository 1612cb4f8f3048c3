-- uses: filled_rows
SELECT site_id, doc_id, col_no,
       regexp_replace(cell, '[\s\p{Z}\x0b\x1c-\x1f\x85]', '', 'g') AS header_name,
       CASE WHEN header_name IN ('日期', '日期时间') THEN 'date_text'
            WHEN header_name IN ('时间', '时段', '上课时间') THEN 'slot_text'
            WHEN header_name IN ('内容', '教学内容', '课程内容', '授课内容') THEN 'content'
            WHEN header_name IN ('主讲人', '教师', '讲师', '授课教师') THEN 'teacher'
            WHEN header_name IN ('职务职称', '职称', '职务', '身份') THEN 'title'
            WHEN header_name IN ('上课地点', '地点', '授课地点') THEN 'location' END AS role
FROM (
    SELECT site_id, doc_id, unnest(header) AS cell, unnest(range(len(header))) AS col_no
    FROM (SELECT DISTINCT site_id, doc_id, header FROM filled_rows)
)

-- What the import workbooks hold: a header row, then the lessons as far as XML can store them.
-- uses: clean_timetable
WITH sheet_rows AS (
    SELECT site_id, doc_id, seq AS row_no,
           ['课程名称', '教学形式', '授课教师', '教师身份', '开始时间', '结束时间', '上课地点', '教职工是否听课'] AS texts
    FROM clean_timetable
    WHERE seq = 1
    UNION ALL
    SELECT site_id, doc_id, seq + 1,
           [course_name, teaching_form, teacher, affiliation, start_text, end_text, location,
            staff_attend]
    FROM clean_timetable
)
SELECT site_id, doc_id, row_no, '课表_' || doc_id || '.xlsx' AS file_name, '课表' AS sheet,
       list_transform(texts, lambda text:
           regexp_replace(text, '[\x00-\x08\x0b\x0c\x0e-\x1f\x{fffe}\x{ffff}]', '', 'g')) AS cells
FROM sheet_rows

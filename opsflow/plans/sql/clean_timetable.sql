-- uses: cells_by_role, timetable_dates, timetable_times
WITH lessons AS (
    SELECT *,
           replace(replace(teacher, ' ', ''), chr(12288), '') AS name,
           list_transform(
               [start_clock, end_clock], lambda clock: lesson_date || ' ' || clock || ':00'
           ) AS texts
    FROM cells_by_role
    JOIN timetable_dates USING (site_id, doc_id, seq)
    JOIN timetable_times USING (site_id, doc_id, seq)
), typed AS (
    SELECT *, list_transform(texts, lambda text: try_strptime(
               regexp_replace(translate(text, '０１２３４５６７８９', '0123456789'), '/0+', '/', 'g'),
               '%Y/%m/%d %H:%M:%S'
           )) AS moments
    FROM lessons
)
SELECT site_id, doc_id, seq, course_name, '无' AS teaching_form, name AS teacher,
       CASE WHEN name = '' THEN '' WHEN title != '' THEN '校内' ELSE '校外' END AS affiliation,
       texts[1] AS start_text, texts[2] AS end_text,
       regexp_replace(location, '[\r\n]', '', 'g') AS location, '' AS staff_attend,
       moments[1] AS start_ts, moments[2] AS end_ts, day_defaulted
FROM typed

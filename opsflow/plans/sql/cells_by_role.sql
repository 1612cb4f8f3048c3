-- Each data row's cells under the names of their roles.
-- uses: timetable_stitch, timetable_header_map
SELECT site_id, doc_id, seq,
       max(cells[col_no + 1]) FILTER (role = 'date_text') AS date_text,
       max(cells[col_no + 1]) FILTER (role = 'slot_text') AS slot_text,
       max(cells[col_no + 1]) FILTER (role = 'content') AS content,
       max(cells[col_no + 1]) FILTER (role = 'teacher') AS teacher,
       max(cells[col_no + 1]) FILTER (role = 'title') AS title,
       max(cells[col_no + 1]) FILTER (role = 'location') AS location
FROM timetable_stitch JOIN timetable_header_map USING (site_id, doc_id)
GROUP BY ALL

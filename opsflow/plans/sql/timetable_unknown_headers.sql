-- uses: timetable_header_map, timetable_rejects
SELECT header_name, count(DISTINCT (site_id, doc_id)) AS n_documents,
       count(DISTINCT site_id) AS n_sites,
       count(DISTINCT (site_id, doc_id)) FILTER (reason = 'missing_column') AS n_blocked
FROM timetable_header_map LEFT JOIN timetable_rejects USING (site_id, doc_id)
WHERE role IS NULL AND header_name != ''
GROUP BY ALL

-- uses: scheduled_lessons
SELECT site_id, teacher, date_trunc('month', start_ts)::DATE AS month_start,
       count(*) AS n_lessons,
       count(*) FILTER (affiliation = '校外') AS n_guest_lessons,
       count(DISTINCT doc_id) AS n_documents,
       sum(date_diff('minute', start_ts, end_ts))::BIGINT AS planned_minutes,
       list_unique(flatten(list(range(start_ts, end_ts, INTERVAL 1 MINUTE))))::BIGINT AS busy_minutes
FROM scheduled_lessons
WHERE teacher != ''
GROUP BY ALL

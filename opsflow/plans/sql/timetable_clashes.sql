-- uses: scheduled_lessons
WITH claims AS (
    SELECT *, unnest(['location', 'teacher']) AS kind, unnest([location, teacher]) AS resource
    FROM scheduled_lessons
)
SELECT site_id, kind, a.doc_id AS doc_id_a, a.seq AS seq_a, b.doc_id AS doc_id_b, b.seq AS seq_b,
       date_diff('minute', greatest(a.start_ts, b.start_ts), least(a.end_ts, b.end_ts))
           AS overlap_minutes
FROM claims a JOIN claims b USING (site_id, kind, resource)
WHERE resource != '' AND (a.doc_id, a.seq) < (b.doc_id, b.seq)
  AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts

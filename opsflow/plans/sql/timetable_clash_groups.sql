-- uses: clean_timetable, timetable_clashes
WITH RECURSIVE links AS (
    SELECT site_id, doc_id_a AS doc_id, doc_id_b AS other FROM timetable_clashes
    UNION
    SELECT site_id, doc_id_b, doc_id_a FROM timetable_clashes
), reachable AS (
    SELECT site_id, doc_id, doc_id AS origin FROM clean_timetable
    UNION
    SELECT site_id, other, origin FROM reachable JOIN links USING (site_id, doc_id)
)
SELECT site_id, doc_id, min(origin) AS group_doc_id, count(*) AS group_size
FROM reachable
GROUP BY ALL

-- uses: clean_timetable, booked_rooms
WITH lessons AS (
    SELECT site_id, doc_id, start_ts, start_ts::DATE AS day,
           TRY_CAST(translate(regexp_extract(location, '\p{Nd}+'), '０１２３４５６７８９', '0123456789')
                    AS BIGINT) AS room
    FROM clean_timetable
    WHERE NOT day_defaulted
)
SELECT site_id, day, room, count(*) AS n_lessons, count(DISTINCT doc_id) AS n_documents,
       min(start_ts) AS first_start
FROM lessons
JOIN site_days USING (site_id, day)
ANTI JOIN (SELECT * FROM booked_rooms WHERE source = 'ledger') USING (site_id, day, room)
WHERE ledger_ok AND room IS NOT NULL
GROUP BY ALL

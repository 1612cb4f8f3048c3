-- uses: current_bookings
WITH counted AS (
    SELECT site_id, day, source,
           TRY_CAST(translate(regexp_extract(location, '\p{Nd}+'), '０１２３４５６７８９', '0123456789')
                    AS BIGINT) AS room
    FROM current_bookings
    WHERE source = 'ledger'
       OR (source = 'published' AND published AND class_id IN ('c0', 'c1') AND location LIKE '%教学%')
)
SELECT site_id, day, source, room, count(*) AS n_bookings
FROM counted
WHERE room IS NOT NULL
GROUP BY ALL

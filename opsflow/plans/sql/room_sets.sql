-- uses: booked_rooms
WITH sources AS (
    SELECT site_id, day, unnest(['published', 'ledger']) AS source,
           unnest([published_ok, ledger_ok]) AS available
    FROM site_days
)
SELECT site_id, day, source, available,
       coalesce(list(room ORDER BY room) FILTER (available AND NOT denied), []) AS auto_rooms,
       coalesce(list(room ORDER BY room)
                FILTER (available AND room IS NOT NULL AND coalesce(denied, true)), [])
           AS manual_rooms
FROM sources
LEFT JOIN booked_rooms USING (site_id, day, source)
LEFT JOIN room_registry USING (site_id, room)
GROUP BY site_id, day, source, available

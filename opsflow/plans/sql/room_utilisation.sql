-- uses: booked_rooms
WITH usage AS (
    SELECT site_id, room, count(*) AS n, max(day) AS last_booked
    FROM booked_rooms JOIN site_days USING (site_id, day)
    WHERE source = 'ledger' AND ledger_ok
    GROUP BY ALL
), counted AS (
    SELECT site_id, count(*) AS total FROM site_days WHERE ledger_ok GROUP BY site_id
)
SELECT site_id, room,
       CASE WHEN denied THEN 'denied' WHEN NOT denied THEN 'auto' ELSE 'unregistered' END AS handling,
       coalesce(total, 0) AS n_days, coalesce(n, 0) AS n_booked, n_booked / total AS share,
       last_booked
FROM room_registry FULL JOIN usage USING (site_id, room) LEFT JOIN counted USING (site_id)

-- uses: room_sets
WITH switches AS (
    SELECT site_id, day, unnest(auto_rooms) AS room, '1' AS v, day + TIME '07:00' AS due_at
    FROM room_sets
    WHERE source = 'ledger'
    UNION ALL
    SELECT site_id, day, room, '0', day + TIME '22:00'
    FROM site_days JOIN room_registry USING (site_id)
)
SELECT site_id, day, room, v, address, '17' AS o, '0' AS id, due_at
FROM switches JOIN room_registry USING (site_id, room)

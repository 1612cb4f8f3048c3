-- uses: latest_acks
SELECT site_id, day, room, '0' AS v, address, '17' AS o, '0' AS id, day + TIME '22:00' AS due_at,
       coalesce(outcome, 'no_ack') AS outcome, response
FROM site_days
JOIN room_registry USING (site_id)
LEFT JOIN (SELECT * FROM latest_acks WHERE v = '0') USING (site_id, day, room)

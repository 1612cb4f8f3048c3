-- uses: room_commands
SELECT site_id, day, room, v, count(DISTINCT ack_id) AS n_acks, min(acked_at) AS first_acked_at
FROM command_acks
SEMI JOIN site_days USING (site_id, day)
ANTI JOIN room_commands USING (site_id, day, room, v)
WHERE ok AND v IN ('0', '1')
GROUP BY ALL

-- uses: room_commands, latest_acks
SELECT site_id, day, room, v, coalesce(outcome, 'no_ack') AS outcome, coalesce(n_acks, 0) AS n_acks,
       response, acked_at
FROM room_commands LEFT JOIN latest_acks USING (site_id, day, room, v)

SELECT site_id, room, 'shared_address' AS finding, address
FROM room_registry
QUALIFY count(*) OVER (PARTITION BY site_id, address) > 1
UNION
SELECT site_id, room, 'never_confirmed', address
FROM room_registry ANTI JOIN (SELECT * FROM command_acks WHERE ok) USING (site_id, room)
UNION
SELECT site_id, room, 'denied_switched_on', address
FROM room_registry JOIN command_acks USING (site_id, room)
WHERE denied AND ok AND v = '1'
UNION
SELECT site_id, room, 'unregistered', NULL
FROM command_acks ANTI JOIN room_registry USING (site_id, room)

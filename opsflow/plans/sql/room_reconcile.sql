-- uses: room_sets
SELECT site_id, day, p.auto_rooms AS published_rooms, l.auto_rooms AS ledger_rooms,
       CASE WHEN NOT p.available OR NOT l.available THEN 'source_unavailable'
            WHEN p.auto_rooms = l.auto_rooms THEN 'match' ELSE 'mismatch' END AS status,
       list_filter(p.auto_rooms, lambda room: l.available AND NOT list_contains(l.auto_rooms, room))
           AS only_published,
       list_filter(l.auto_rooms, lambda room: p.available AND NOT list_contains(p.auto_rooms, room))
           AS only_ledger
FROM room_sets p JOIN room_sets l USING (site_id, day)
WHERE p.source = 'published' AND l.source = 'ledger'

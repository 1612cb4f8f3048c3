-- uses: booked_rooms
WITH morning AS (
    SELECT site_id, day,
           TRY_CAST(translate(regexp_extract(location, '\p{Nd}+'), '０１２３４５６７８９', '0123456789')
                    AS BIGINT) AS room
    FROM bookings
    WHERE source = 'ledger' AND landed_at <= day + TIME '07:00'
    QUALIFY row_number()
        OVER (PARTITION BY site_id, day, row_no ORDER BY landed_at DESC, booking_id DESC) = 1
), final AS (
    SELECT site_id, day, room FROM booked_rooms WHERE source = 'ledger'
), changes AS (
    SELECT *, 'missed' AS effect FROM (FROM final EXCEPT FROM morning)
    UNION ALL
    SELECT *, 'needless' FROM (FROM morning EXCEPT FROM final)
)
SELECT site_id, day, room, effect
FROM changes JOIN site_days USING (site_id, day) JOIN room_registry USING (site_id, room)
WHERE ledger_ok AND NOT denied

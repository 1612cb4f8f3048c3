-- Spans are cut into clock hours, each of which is needed or not as a whole.
-- uses: room_powered_spans, booked_rooms
WITH spans AS (
    SELECT *, coalesce(off_at, TIMESTAMP '2025-05-05') AS ended_at FROM room_powered_spans
), hours AS (
    SELECT *, hour_start::DATE AS day,
           date_diff('microsecond', greatest(on_at, hour_start),
                     least(ended_at, hour_start + INTERVAL 1 HOUR)) AS micros
    FROM (
        SELECT *, unnest(range(date_trunc('hour', on_at), ended_at, INTERVAL 1 HOUR)) AS hour_start
        FROM spans
        WHERE ended_at > on_at
    )
), judged AS (
    SELECT *, if(ledger_ok, n_bookings IS NOT NULL, NULL) AS booked
    FROM hours
    LEFT JOIN (SELECT * FROM booked_rooms WHERE source = 'ledger') USING (site_id, day, room)
    LEFT JOIN site_days USING (site_id, day)
)
SELECT site_id, day, room, booked, (sum(micros) // 1000000)::BIGINT AS powered_seconds,
       (sum(if(NOT booked OR hour(hour_start) NOT BETWEEN 7 AND 21, micros, 0)) // 1000000)::BIGINT
           AS wasted_seconds,
       bool_or(off_at IS NULL) AS still_on
FROM judged
GROUP BY ALL

WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM command_acks WHERE ok AND v IN ('0', '1'))
    QUALIFY v != lag(v, 1, '0') OVER (PARTITION BY site_id, room ORDER BY acked_at, ack_id)
)
SELECT ack_id AS on_ack_id, site_id, room, acked_at AS on_at,
       lead(acked_at) OVER (PARTITION BY site_id, room ORDER BY acked_at, ack_id) AS off_at,
       date_diff('microsecond', on_at, off_at) // 1000000 AS powered_seconds,
       off_at::DATE > on_at::DATE AS overnight
FROM changes
QUALIFY v = '1'

WITH answers AS (
    SELECT *, count(*) FILTER (ok)
               OVER (PARTITION BY site_id, room ORDER BY acked_at DESC, ack_id DESC) AS successes_since
    FROM (SELECT DISTINCT * FROM command_acks WHERE v IN ('0', '1'))
)
SELECT site_id, room, max(v = '1') FILTER (ok AND successes_since = 1) AS is_on,
       count(*) FILTER (successes_since = 0) AS n_open_failures, max(acked_at) AS last_acked_at
FROM answers
GROUP BY ALL

-- uses: room_sets, room_reconcile, command_outcomes
WITH logins AS (
    SELECT site_id, log_date AS day, count(*) AS n_logins, count(DISTINCT user_name) AS n_users
    FROM login_log
    GROUP BY ALL
)
SELECT site_id, day, coalesce(n_logins, 0) AS n_logins, coalesce(n_users, 0) AS n_users,
       len(auto_rooms) AS n_auto_rooms, len(manual_rooms) AS n_manual_rooms, status,
       count(outcome) AS n_commands, count(*) FILTER (outcome = 'failed') AS n_failed,
       count(*) FILTER (outcome = 'no_ack') AS n_no_ack
FROM room_sets
JOIN room_reconcile USING (site_id, day)
LEFT JOIN logins USING (site_id, day)
LEFT JOIN command_outcomes USING (site_id, day)
WHERE source = 'ledger'
GROUP BY ALL

SELECT site_id, date_trunc('hour', logged_at) AS hour_start, count(*) AS n_logins,
       count(DISTINCT log_id) AS n_entries, count(DISTINCT user_name) AS n_users
FROM login_log
WHERE logged_at IS NOT NULL
GROUP BY ALL

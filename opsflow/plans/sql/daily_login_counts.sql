SELECT site_id, log_date, user_name, count(*) AS n_logins, count(DISTINCT log_id) AS n_entries,
       max(landed_at) AS last_landed_at
FROM login_log
WHERE user_name IS NOT NULL
GROUP BY ALL

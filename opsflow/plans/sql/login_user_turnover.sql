SELECT site_id, user_name,
       count(*) FILTER (log_date < DATE '2025-04-17') AS n_previous,
       count(*) FILTER (log_date >= DATE '2025-04-17') AS n_current,
       CASE WHEN n_previous = 0 THEN 'new' WHEN n_current = 0 THEN 'lapsed' ELSE 'kept' END AS change
FROM login_log
WHERE user_name IS NOT NULL AND log_date BETWEEN DATE '2025-04-07' AND DATE '2025-04-26'
GROUP BY site_id, user_name

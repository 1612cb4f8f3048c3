SELECT site_id, log_date, count(DISTINCT log_id) AS n_entries, count(*) - n_entries AS n_copies,
       count(DISTINCT log_id) FILTER (user_name IS NULL) AS n_unnamed,
       count(DISTINCT log_id) FILTER (landed_at >= log_date + 2) AS n_late,
       count(DISTINCT log_id) FILTER (logged_at IS NULL) AS n_untimed,
       count(DISTINCT log_id) FILTER (logged_at < log_date - 1 OR logged_at >= log_date + 2)
           AS n_wrong_clock
FROM login_log
GROUP BY site_id, log_date

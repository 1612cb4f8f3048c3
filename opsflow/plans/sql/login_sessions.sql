WITH entries AS (
    SELECT DISTINCT log_id, site_id, user_name, logged_at, terminal
    FROM login_log
    WHERE user_name IS NOT NULL AND logged_at IS NOT NULL
), gaps AS (
    SELECT *, logged_at > lag(logged_at) OVER account + INTERVAL 30 MINUTE AS after_pause
    FROM entries
    WINDOW account AS (PARTITION BY site_id, user_name ORDER BY logged_at, log_id)
), visits AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER account AS visit
    FROM gaps
    WINDOW account AS (PARTITION BY site_id, user_name ORDER BY logged_at, log_id)
)
SELECT site_id, user_name, min(logged_at) AS started_at, max(logged_at) AS ended_at,
       count(*) AS n_entries, count(DISTINCT terminal) AS n_terminals
FROM visits
GROUP BY site_id, user_name, visit

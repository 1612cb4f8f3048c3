WITH counts AS (
    SELECT site_id, run_date, user_name, count(*) AS n
    FROM (SELECT *, log_date + unnest(range(1, 11))::INTEGER AS run_date FROM login_log)
    GROUP BY ALL
)
SELECT site_id, run_date, sum(n)::BIGINT AS n_rows, count(user_name) AS n_users,
       first(user_name ORDER BY n DESC, user_name) FILTER (user_name IS NOT NULL) AS top_user,
       max(n) FILTER (user_name IS NOT NULL) AS top_logins
FROM counts
GROUP BY ALL

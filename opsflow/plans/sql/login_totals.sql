-- uses: recent_logins
SELECT site_id, count(*) AS n_rows, count(*) - count(user_name) AS n_unnamed,
       count(DISTINCT user_name) AS n_users
FROM recent_logins
GROUP BY ROLLUP (site_id)

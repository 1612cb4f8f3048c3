-- uses: recent_logins
SELECT user_name, count(*) AS n_logins,
       row_number() OVER (ORDER BY count(*) DESC, user_name) AS rank_no
FROM recent_logins
WHERE user_name IS NOT NULL
GROUP BY user_name

-- uses: power_off_outcomes
SELECT site_id, room, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days,
       count(*) FILTER (outcome = 'no_ack') AS n_silent
FROM (
    SELECT *, day - (row_number() OVER (PARTITION BY site_id, room ORDER BY day))::INTEGER AS streak
    FROM power_off_outcomes
    WHERE outcome != 'ok'
)
GROUP BY site_id, room, streak
HAVING count(*) >= 2

-- uses: clean_timetable, timetable_dates, timetable_times
SELECT site_id, doc_id, count(*) AS n_rows,
       count(*) FILTER (month_text IS NULL) AS n_no_month,
       count(*) FILTER (day_defaulted) AS n_day_defaulted,
       count(*) FILTER (time_source = 'default') AS n_time_defaulted,
       count(*) FILTER (start_ts IS NULL OR end_ts IS NULL) AS n_invalid,
       count(*) FILTER (end_ts <= start_ts) AS n_backwards,
       count(*) FILTER (start_ts < end_ts AND NOT day_defaulted AND time_source != 'default')
           AS n_sound
FROM clean_timetable
JOIN timetable_dates USING (site_id, doc_id, seq, day_defaulted)
JOIN timetable_times USING (site_id, doc_id, seq)
GROUP BY ALL

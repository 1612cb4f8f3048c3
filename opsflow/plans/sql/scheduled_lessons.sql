-- The lessons whose time can be trusted.
-- uses: clean_timetable
SELECT * FROM clean_timetable WHERE NOT day_defaulted AND start_ts < end_ts

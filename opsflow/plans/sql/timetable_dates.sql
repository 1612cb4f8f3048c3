-- uses: cells_by_role, timetable_rejects
WITH written AS (
    SELECT site_id, doc_id, seq,
           last_value(nullif(regexp_extract(date_text, '(\p{Nd}+)月', 1), '') IGNORE NULLS)
               OVER (PARTITION BY site_id, doc_id ORDER BY seq) AS month_digits,
           regexp_extract(date_text, '(\p{Nd}+)[日号]?$', 1) AS day_digits
    FROM cells_by_role ANTI JOIN timetable_rejects USING (site_id, doc_id)
)
SELECT site_id, doc_id, seq,
       repeat('0', 2 - length(month_digits)) || month_digits AS month_text,
       if(day_digits = '', '01', repeat('0', 2 - length(day_digits)) || day_digits) AS day_text,
       day_digits = '' AS day_defaulted,
       '2025/' || coalesce(month_text, 'None') || '/' || day_text AS lesson_date
FROM written

-- uses: current_bookings
SELECT location,
       nullif(regexp_extract(location, '\p{Nd}+'), '') AS room_text,
       TRY_CAST(translate(room_text, '０１２３４５６７８９', '0123456789') AS BIGINT) AS room,
       CASE WHEN room_text IS NULL THEN 'no_digits'
            WHEN room IS NULL THEN 'unusable'
            WHEN len(regexp_extract_all(location, '\p{Nd}+')) > 1 THEN 'several_numbers'
            WHEN room_text != room::VARCHAR THEN 'text_differs' ELSE 'plain' END AS verdict,
       location LIKE '%教学%' AS has_keyword, n_rows, n_sites
FROM (
    SELECT location, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites
    FROM current_bookings
    WHERE location IS NOT NULL
    GROUP BY location
)

SELECT site_id, day, source, row_no, booking_id, class_id, published, location, landed_at,
       min(landed_at) OVER versions AS first_landed_at
FROM bookings
WINDOW versions AS (PARTITION BY site_id, day, source, row_no)
QUALIFY row_number() OVER (versions ORDER BY landed_at DESC, booking_id DESC) = 1

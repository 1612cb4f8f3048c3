-- The log rows of the ten days before the run date.
SELECT * FROM login_log WHERE log_date BETWEEN DATE '2025-04-17' AND DATE '2025-04-26'

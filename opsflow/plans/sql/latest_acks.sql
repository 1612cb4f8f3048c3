-- Each command's latest acknowledgement, and how many different ones it has.
SELECT *, count(*) OVER command AS n_acks, if(ok, 'ok', 'failed') AS outcome
FROM (SELECT DISTINCT * FROM command_acks)
WINDOW command AS (PARTITION BY site_id, day, room, v)
QUALIFY row_number() OVER (command ORDER BY acked_at DESC, ack_id DESC) = 1

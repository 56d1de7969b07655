-- Payment wall-clock times as UTC instants; a repeated wall time takes the earlier instant.
WITH z AS (SELECT name FROM pg_timezone_names()),
p AS (
    SELECT payment_id, paid_at_local, time_zone,
           CASE WHEN time_zone IN (SELECT name FROM z) THEN timezone(time_zone, paid_at_local) END AS late_pick
    FROM payments
)
SELECT payment_id, paid_at_local, time_zone,
       CASE WHEN late_pick IS NULL THEN NULL
            WHEN timezone(time_zone, late_pick - INTERVAL 1 HOUR) = paid_at_local THEN late_pick - INTERVAL 1 HOUR
            ELSE late_pick END AS paid_at_utc,
       CASE WHEN time_zone IS NULL THEN 'missing_time_zone'
            WHEN time_zone NOT IN (SELECT name FROM z) THEN 'unknown_time_zone' END AS reason
FROM p

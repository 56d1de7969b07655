sessions AS (
    WITH rows_kept AS (
        SELECT user_id, event_id, event_ts, CAST(floor(epoch(event_ts)) AS BIGINT) AS sec
        FROM clickstream
        WHERE user_id IS NOT NULL AND is_bot = false
          AND epoch_us(received_ts) - epoch_us(event_ts) <= 3600000000
    ),
    g AS (
        SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w > 1800 THEN 1 ELSE 0 END AS starts
        FROM rows_kept WINDOW w AS (PARTITION BY user_id ORDER BY sec, event_ts, event_id)
    ),
    n AS (
        SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY sec, event_ts, event_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sno
        FROM g
    )
    SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
           count(DISTINCT event_id)::BIGINT AS events
    FROM n GROUP BY user_id, sno
),

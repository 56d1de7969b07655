human_clicks AS (
    SELECT * FROM clickstream WHERE user_id IS NOT NULL AND is_bot = false
),
click_gaps AS (
    SELECT *,
           lag(event_ts) OVER w AS prev_ts,
           (floor(epoch(event_ts)) - floor(epoch(lag(event_ts) OVER w))) / 60.0 AS gap_min
    FROM human_clicks
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id, received_ts)
),
click_sessions AS (
    SELECT *,
           sum(CASE WHEN gap_min IS NULL OR gap_min > 30 THEN 1 ELSE 0 END) OVER (
               PARTITION BY user_id ORDER BY event_ts, event_id, received_ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_no
    FROM click_gaps
),

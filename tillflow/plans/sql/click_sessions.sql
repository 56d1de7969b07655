-- Human click events numbered into sessions split by gaps over 30 minutes (whole seconds).
WITH human AS (
    SELECT * FROM clickstream WHERE user_id IS NOT NULL AND is_bot = false
), gaps AS (
    SELECT *,
           lag(event_ts) OVER w AS prev_ts,
           (floor(epoch(event_ts)) - floor(epoch(lag(event_ts) OVER w))) / 60.0 AS gap_min
    FROM human
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id, received_ts)
), flags AS (
    SELECT *, CAST(CASE WHEN gap_min IS NULL OR gap_min > 30 THEN 1 ELSE 0 END AS INTEGER) AS new_session
    FROM gaps
)
SELECT event_id, user_id, event_ts, received_ts, event_type, product_id, page_url, user_agent, is_bot,
       prev_ts, gap_min, new_session,
       sum(new_session) OVER (PARTITION BY user_id ORDER BY event_ts, event_id, received_ts
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session_no
FROM flags

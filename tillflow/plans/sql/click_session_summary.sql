-- One row per human click session: span, size and whether it reached cart and purchase.
WITH
-- include: human_sessions
result AS (
    SELECT user_id, session_no, min(event_ts) AS session_start, max(event_ts) AS session_end,
           count(*)::BIGINT AS events, count(DISTINCT event_id)::BIGINT AS distinct_events,
           bool_or(lower(trim(event_type, ' ')) = 'add_to_cart') AS has_cart,
           bool_or(lower(trim(event_type, ' ')) = 'purchase') AS has_purchase
    FROM click_sessions GROUP BY user_id, session_no
)
SELECT * FROM result

-- Sessions, cart and purchasing sessions and conversion per UTC day of session start.
WITH
-- include: human_sessions
s AS (
    SELECT user_id, session_no, min(event_ts) AS session_start,
           bool_or(lower(trim(event_type, ' ')) = 'add_to_cart') AS has_cart,
           bool_or(lower(trim(event_type, ' ')) = 'purchase') AS has_purchase
    FROM click_sessions GROUP BY user_id, session_no
)
SELECT CAST(session_start AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE has_cart)::BIGINT AS cart_sessions, count(*) FILTER (WHERE has_purchase)::BIGINT AS purchase_sessions,
       count(*) FILTER (WHERE has_purchase)::DOUBLE / count(*) AS conversion_rate
FROM s GROUP BY ALL

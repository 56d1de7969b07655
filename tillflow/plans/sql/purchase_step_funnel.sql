-- Users reaching product view, cart, checkout and purchase in time order.
WITH ev AS (
    SELECT user_id, event_ts, lower(trim(event_type, ' ')) AS et
    FROM clickstream WHERE user_id IS NOT NULL AND is_bot = false
),
s1 AS (SELECT user_id, min(event_ts) AS t FROM ev WHERE et = 'product_view' GROUP BY user_id),
s2 AS (SELECT e.user_id, min(e.event_ts) AS t FROM ev e JOIN s1 ON e.user_id = s1.user_id AND e.event_ts >= s1.t
       WHERE e.et = 'add_to_cart' GROUP BY e.user_id),
s3 AS (SELECT e.user_id, min(e.event_ts) AS t FROM ev e JOIN s2 ON e.user_id = s2.user_id AND e.event_ts >= s2.t
       WHERE e.et = 'checkout' GROUP BY e.user_id),
s4 AS (SELECT e.user_id, min(e.event_ts) AS t FROM ev e JOIN s3 ON e.user_id = s3.user_id AND e.event_ts >= s3.t
       WHERE e.et = 'purchase' GROUP BY e.user_id),
c AS (
    SELECT 1 AS step_no, 'product_view' AS step, (SELECT count(*) FROM s1) AS users
    UNION ALL SELECT 2, 'add_to_cart', (SELECT count(*) FROM s2)
    UNION ALL SELECT 3, 'checkout', (SELECT count(*) FROM s3)
    UNION ALL SELECT 4, 'purchase', (SELECT count(*) FROM s4)
)
SELECT CAST(step_no AS INTEGER) AS step_no, step, CAST(users AS BIGINT) AS users,
       CASE WHEN step_no = 1 THEN NULL ELSE users::DOUBLE / nullif(lag(users) OVER (ORDER BY step_no), 0) END AS conversion_from_previous,
       users::DOUBLE / nullif(first_value(users) OVER (ORDER BY step_no), 0) AS conversion_from_start
FROM c

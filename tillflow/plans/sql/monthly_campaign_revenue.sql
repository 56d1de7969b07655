-- Sales credited to the customer's last campaign visit on the day of purchase or the 30 days before.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: rates
-- include: usd_lines
visits AS (
    SELECT user_id, event_ts, CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day,
           regexp_extract(page_url, '^[^?#]*\?(?:[^#]*?&)?utm_source=([^&#]+)', 1) AS source
    FROM clickstream WHERE user_id IS NOT NULL AND is_bot = false
),
bought AS (SELECT DISTINCT customer_id, event_date FROM usd_lines),
credited AS (
    SELECT b.customer_id, b.event_date, v.source
    FROM bought b JOIN visits v ON v.user_id = b.customer_id AND v.day BETWEEN b.event_date - 30 AND b.event_date
    WHERE v.source <> ''
    QUALIFY row_number() OVER (PARTITION BY b.customer_id, b.event_date ORDER BY v.event_ts DESC, v.source) = 1
)
SELECT l.month, c.source, count(DISTINCT l.order_id)::BIGINT AS orders, count(DISTINCT l.customer_id)::BIGINT AS buyers,
       sum(l.usd) AS revenue_usd
FROM usd_lines l LEFT JOIN credited c ON l.customer_id = c.customer_id AND l.event_date = c.event_date
GROUP BY l.month, c.source

-- Monthly sales per category, as products were classified when sold and as they are now.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: product_dim
-- include: rates
-- include: usd_lines
versions AS (SELECT product_id, category, export_ts, CAST(export_ts AT TIME ZONE 'UTC' AS DATE) AS day FROM products),
sold AS (SELECT DISTINCT product_id, event_date FROM usd_lines),
past AS (
    SELECT s.product_id, s.event_date, v.category
    FROM sold s JOIN versions v ON s.product_id = v.product_id
    QUALIFY row_number() OVER (
        PARTITION BY s.product_id, s.event_date
        ORDER BY v.day <= s.event_date DESC,
                 CASE WHEN v.day <= s.event_date THEN -epoch_us(v.export_ts) ELSE epoch_us(v.export_ts) END) = 1
),
both_ways AS (
    SELECT l.month, p.category AS category_then, d.category AS category_now, l.usd
    FROM usd_lines l JOIN past p ON l.product_id = p.product_id AND l.event_date = p.event_date
    JOIN prod_dim d ON l.product_id = d.product_id
),
entries AS (
    SELECT month, category_then AS category, 1 AS n_then, usd AS usd_then, 0 AS n_now, NULL AS usd_now FROM both_ways
    UNION ALL
    SELECT month, category_now, 0, NULL, 1, usd FROM both_ways
)
SELECT month, category, sum(n_then)::BIGINT AS lines_then, sum(usd_then) AS revenue_then_usd,
       sum(n_now)::BIGINT AS lines_now, sum(usd_now) AS revenue_now_usd
FROM entries GROUP BY month, category

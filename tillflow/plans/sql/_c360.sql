c360 AS (
    SELECT r.customer_id, r.recency_days, r.frequency, r.monetary, d.name, d.country
    FROM (
        SELECT customer_id,
               CAST(DATE '2026-01-01' - max(event_date) AS INTEGER) AS recency_days,
               count(*)::BIGINT AS frequency,
               sum(total) AS monetary
        FROM valid_lines GROUP BY customer_id) r
    LEFT JOIN cust_dim d ON r.customer_id = d.customer_id
),
labels AS (
    SELECT customer_id, recency_days, CAST(CASE WHEN recency_days > 60 THEN 1 ELSE 0 END AS INTEGER) AS churned
    FROM c360
),

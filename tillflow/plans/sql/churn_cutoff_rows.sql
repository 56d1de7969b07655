-- Leak-free churn rows at cutoff 2025-07-01: RFM before it, label from the next 60 days.
WITH
-- include: customer_dim
-- include: valid_lines
cut AS (
    SELECT customer_id,
           max(CASE WHEN event_date < DATE '2025-07-01' THEN event_date END) AS last_d,
           count(*) FILTER (WHERE event_date < DATE '2025-07-01')::BIGINT AS frequency,
           sum(CASE WHEN event_date < DATE '2025-07-01' THEN total END) AS monetary,
           count(*) FILTER (WHERE event_date >= DATE '2025-07-01' AND event_date <= DATE '2025-08-29') AS nxt
    FROM valid_lines GROUP BY customer_id
)
SELECT customer_id, CAST(DATE '2025-07-01' - last_d AS INTEGER) AS recency_days, frequency, monetary,
       CAST(CASE WHEN nxt > 0 THEN 0 ELSE 1 END AS INTEGER) AS churned
FROM cut WHERE last_d IS NOT NULL

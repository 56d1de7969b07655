-- Customers and summed frequency per 30-day recency cell, 1000-unit value cell and status.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
-- include: dashboard_feed
g AS (
    SELECT CAST(floor(recency_days / 30.0) AS INTEGER) AS recency_cell,
           CAST(floor(monetary / 1000.0) AS BIGINT) AS value_cell,
           churn_status, frequency
    FROM feed
)
SELECT recency_cell, value_cell, churn_status, count(*)::BIGINT AS customers, sum(frequency)::BIGINT AS frequency_sum
FROM g GROUP BY ALL

-- Customers per churn-probability bin (20 equal bins on [0, 1]) and status.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
-- include: dashboard_feed
b AS (SELECT CAST(least(floor(churn_probability * 20) + 1, 20) AS INTEGER) AS bin, churn_status FROM feed)
SELECT bin, (bin - 1) / 20.0 AS bin_low, bin / 20.0 AS bin_high, churn_status, count(*)::BIGINT AS customers
FROM b GROUP BY ALL

-- Churn label per customer of the customer 360 mart (recency over 60 days).
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
result AS (SELECT customer_id, recency_days, churned FROM labels)
SELECT * FROM result

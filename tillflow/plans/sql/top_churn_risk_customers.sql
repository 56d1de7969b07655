-- Ten customers with the highest stand-in churn score (odd ids scored), NULL scores last.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
s AS (
    SELECT c.*, CASE WHEN c.customer_id % 2 = 1
                     THEN (least(c.recency_days, 300) + (c.customer_id * 37) % 701) / 1000.0 END AS p
    FROM c360 c
),
r AS (
    SELECT *, row_number() OVER (ORDER BY p DESC NULLS LAST, customer_id ASC) AS rk FROM s
)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, recency_days, frequency, monetary, round(p, 4) AS churn_risk
FROM r WHERE rk <= 10

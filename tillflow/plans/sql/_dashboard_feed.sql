feed AS (
    SELECT c.customer_id,
           CAST(coalesce(c.recency_days, 0) AS INTEGER) AS recency_days,
           CAST(greatest(coalesce(c.frequency, 1), 1) AS BIGINT) AS frequency,
           CAST(coalesce(c.monetary, 0.0) AS DOUBLE) AS monetary,
           coalesce(s.p, 0.0) AS churn_probability,
           CAST(CASE WHEN coalesce(s.p, 0.0) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS churn_prediction,
           CASE WHEN coalesce(s.p, 0.0) >= 0.5 THEN '1 (At Risk)' ELSE '0 (Retained)' END AS churn_status
    FROM c360 c
    LEFT JOIN (
        SELECT customer_id, (least(recency_days, 300) + (customer_id * 37) % 701) / 1000.0 AS p
        FROM c360 WHERE customer_id % 2 = 1) s
    ON c.customer_id = s.customer_id
),

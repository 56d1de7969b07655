-- R, F and M scores 1-5 by exact quintiles of the customer 360 mart, and a named segment.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
m AS (
    SELECT f.measure,
           CASE f.measure WHEN 'recency_days' THEN CAST(c.recency_days AS DOUBLE)
                          WHEN 'frequency' THEN CAST(c.frequency AS DOUBLE) ELSE c.monetary END AS value
    FROM c360 c CROSS JOIN (VALUES ('recency_days'), ('frequency'), ('monetary')) f(measure)
),
rk AS (
    SELECT measure, value, row_number() OVER (PARTITION BY measure ORDER BY value) AS rn,
           count(*) OVER (PARTITION BY measure) AS n
    FROM m WHERE value IS NOT NULL
),
edges AS (
    SELECT DISTINCT measure, value AS edge FROM rk JOIN (VALUES (2), (4), (6), (8)) t(i) ON rn = (t.i * n + 9) // 10
),
k AS (
    SELECT c.customer_id,
           CASE WHEN c.recency_days IS NULL THEN NULL ELSE
               5 - (SELECT count(*) FROM edges e WHERE e.measure = 'recency_days' AND e.edge < c.recency_days) END AS r_score,
           CASE WHEN c.frequency IS NULL THEN NULL ELSE
               1 + (SELECT count(*) FROM edges e WHERE e.measure = 'frequency' AND e.edge < c.frequency) END AS f_score,
           CASE WHEN c.monetary IS NULL THEN NULL ELSE
               1 + (SELECT count(*) FROM edges e WHERE e.measure = 'monetary' AND e.edge < c.monetary) END AS m_score
    FROM c360 c
)
SELECT customer_id, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score,
       CAST(m_score AS INTEGER) AS m_score,
       CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'champions'
            WHEN f_score >= 4 THEN 'loyal'
            WHEN r_score >= 4 AND f_score <= 2 THEN 'new'
            WHEN r_score <= 2 AND f_score >= 3 THEN 'at_risk'
            WHEN r_score <= 2 THEN 'hibernating'
            ELSE 'others' END AS segment
FROM k

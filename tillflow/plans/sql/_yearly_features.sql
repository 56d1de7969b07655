yearly AS (
    SELECT customer_id, year(event_date) AS yr,
           CAST(make_date(year(event_date) + 1, 1, 1) - max(event_date) AS DOUBLE) AS recency_days,
           count(*)::DOUBLE AS frequency,
           sum(total) AS monetary
    FROM valid_lines WHERE year(event_date) IN (2024, 2025)
    GROUP BY customer_id, year(event_date)
),
vals AS (
    SELECT 'churn' AS job, f.feature,
           CASE WHEN y.yr = 2024 THEN 'baseline' ELSE 'current' END AS side,
           CASE f.feature WHEN 'recency_days' THEN y.recency_days
                          WHEN 'frequency' THEN y.frequency ELSE y.monetary END AS value
    FROM yearly y CROSS JOIN (VALUES ('recency_days'), ('frequency'), ('monetary')) f(feature)
),

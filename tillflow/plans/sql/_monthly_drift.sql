vals AS (
    SELECT 'purchases' AS job, f.feature,
           CASE WHEN year(v.event_date) = 2024 THEN 'baseline' ELSE strftime(v.event_date, '%Y-%m') END AS side,
           CASE f.feature WHEN 'amount' THEN v.total ELSE CAST(v.quantity AS DOUBLE) END AS value
    FROM valid_lines v CROSS JOIN (VALUES ('amount'), ('quantity')) f(feature)
    WHERE year(v.event_date) IN (2024, 2025)
    UNION ALL
    SELECT 'payments', 'amount',
           CASE WHEN year(CAST(paid_at_local AS DATE)) = 2024 THEN 'baseline'
                ELSE strftime(CAST(paid_at_local AS DATE), '%Y-%m') END,
           amount
    FROM payments
    WHERE status = 'captured' AND year(CAST(paid_at_local AS DATE)) IN (2024, 2025)
),
-- include: psi
history AS (
    SELECT (CAST(strptime(side || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC') AS run_ts,
           job, feature, psi
    FROM psi_rows
),

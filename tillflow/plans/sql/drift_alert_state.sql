-- Alert state per feature from each job's latest drift score at or before 2025-12-15.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: monthly_drift
upto AS (SELECT * FROM history WHERE run_ts <= TIMESTAMPTZ '2025-12-15 00:00:00+00'),
latest AS (SELECT job, feature, max_by({'p': psi}, run_ts).p AS psi FROM upto GROUP BY ALL),
per_feature AS (
    SELECT feature, max(psi) AS latest_psi, bool_or(psi IS NULL) AS has_null FROM latest GROUP BY feature
),
features AS (SELECT DISTINCT feature FROM history)
SELECT f.feature, p.latest_psi,
       CASE WHEN p.latest_psi > 0.2 THEN 'alerting' WHEN p.has_null THEN 'error' ELSE 'ok' END AS state
FROM features f LEFT JOIN per_feature p USING (feature)

-- Largest PSI over jobs per run time and feature.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: monthly_drift
result AS (SELECT run_ts, feature, max(psi) AS max_psi FROM history GROUP BY ALL)
SELECT * FROM result

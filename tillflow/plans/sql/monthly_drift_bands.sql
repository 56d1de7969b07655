-- Every monthly drift row with its green, yellow or red band.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: monthly_drift
result AS (
    SELECT run_ts, job, feature, psi,
           CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'green' WHEN psi < 0.2 THEN 'yellow' ELSE 'red' END AS band
    FROM history
)
SELECT * FROM result

-- PSI of order amounts, quantities and captured payment amounts per month of 2025 against 2024.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: monthly_drift
result AS (SELECT run_ts, job, feature, psi FROM history)
SELECT * FROM result

-- PSI of each churn feature: customers' 2025 features against their 2024 features.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: yearly_features
-- include: psi
result AS (SELECT feature, psi FROM psi_rows)
SELECT * FROM result

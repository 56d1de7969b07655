-- Feature PSI with its band and alert flag (alert above 0.2 or on a missing score).
WITH
-- include: customer_dim
-- include: valid_lines
-- include: yearly_features
-- include: psi
result AS (
    SELECT feature, psi,
           CASE WHEN psi IS NULL THEN NULL WHEN psi < 0.1 THEN 'green' WHEN psi < 0.2 THEN 'yellow' ELSE 'red' END AS band,
           (psi IS NULL OR psi > 0.2) AS alert
    FROM psi_rows
)
SELECT * FROM result

-- Customers, churners and churn rate of the labelled customers.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
bal AS (SELECT count(*)::BIGINT AS customers, count(*) FILTER (WHERE churned = 1)::BIGINT AS churned FROM labels)
SELECT customers, churned, CASE WHEN customers = 0 THEN NULL ELSE churned::DOUBLE / customers END AS churn_rate
FROM bal

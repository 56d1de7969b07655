-- Customers, predicted churners and revenue at risk per customer country.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
-- include: dashboard_feed
j AS (SELECT f.*, c.country FROM feed f JOIN c360 c USING (customer_id))
SELECT country, count(*)::BIGINT AS customers, count(*) FILTER (WHERE churn_prediction = 1)::BIGINT AS at_risk,
       coalesce(sum(CASE WHEN churn_prediction = 1 THEN monetary END), 0.0) AS revenue_at_risk,
       count(*) FILTER (WHERE churn_prediction = 1) * 100.0 / count(*) AS churn_rate_pct
FROM j GROUP BY country

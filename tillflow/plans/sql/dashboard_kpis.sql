-- Headline churn figures of the dashboard feed.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
-- include: dashboard_feed
k AS (
    SELECT count(*)::BIGINT AS customers, count(*) FILTER (WHERE churn_prediction = 1)::BIGINT AS at_risk,
           sum(CASE WHEN churn_prediction = 1 THEN monetary END) AS rev
    FROM feed
)
SELECT customers, at_risk,
       CASE WHEN customers = 0 THEN 0.0 ELSE at_risk * 100.0 / customers END AS churn_rate_pct,
       coalesce(rev, 0.0) AS revenue_at_risk
FROM k

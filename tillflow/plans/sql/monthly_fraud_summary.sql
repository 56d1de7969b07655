-- Payments, confirmed fraud, fraud amount in US dollars and fraud rate per month and method.
WITH
-- include: rates
pay AS (SELECT DISTINCT * FROM payments),
pd AS (SELECT *, CAST(paid_at_local AS DATE) AS d, upper(trim(currency, ' ')) AS code FROM pay),
conv AS (SELECT pd.*, r.usd_per_unit FROM pd ASOF LEFT JOIN rates r ON pd.code = r.code AND pd.d >= r.rate_date)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, method, count(*)::BIGINT AS payments,
       count(*) FILTER (WHERE is_fraud)::BIGINT AS flagged,
       coalesce(sum(CASE WHEN is_fraud THEN amount * usd_per_unit END), 0.0) AS flagged_amount_usd,
       count(*) FILTER (WHERE is_fraud)::DOUBLE / count(*) AS fraud_rate
FROM conv GROUP BY ALL

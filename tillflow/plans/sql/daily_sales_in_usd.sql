-- Daily sales per category in US dollars, counting lines that could not be converted.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: product_dim
-- include: rates
l AS (SELECT v.*, upper(trim(v.currency, ' ')) AS code, d.category FROM valid_lines v JOIN prod_dim d USING (product_id)),
c AS (SELECT l.*, r.usd_per_unit FROM l ASOF LEFT JOIN rates r ON l.code = r.code AND l.event_date >= r.rate_date)
SELECT event_date, category, sum(total * usd_per_unit) AS revenue_usd, count(*)::BIGINT AS orders,
       count(DISTINCT customer_id)::BIGINT AS buyers, count(*) FILTER (WHERE usd_per_unit IS NULL)::BIGINT AS unconverted_lines
FROM c GROUP BY event_date, category

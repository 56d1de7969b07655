-- Monthly US-dollar sales per country and category, per country, and in all.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: product_dim
-- include: rates
l AS (
    SELECT v.*, upper(trim(v.currency, ' ')) AS code, p.category, c.country,
           CAST(date_trunc('month', v.event_date) AS DATE) AS month
    FROM valid_lines v JOIN prod_dim p USING (product_id) JOIN cust_dim c ON v.customer_id = c.customer_id
),
s AS (SELECT l.*, total * r.usd_per_unit AS usd FROM l ASOF LEFT JOIN rates r ON l.code = r.code AND l.event_date >= r.rate_date)
SELECT 'category' AS level, month, country, category, sum(usd) AS revenue_usd,
       count(DISTINCT order_id)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS buyers
FROM s GROUP BY month, country, category
UNION ALL
SELECT 'country', month, country, NULL, sum(usd), count(DISTINCT order_id), count(DISTINCT customer_id)
FROM s GROUP BY month, country
UNION ALL
SELECT 'month', month, NULL, NULL, sum(usd), count(DISTINCT order_id), count(DISTINCT customer_id)
FROM s GROUP BY month

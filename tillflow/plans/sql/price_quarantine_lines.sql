-- Order lines whose unit price in US dollars is ten or more times off the list price.
WITH
-- include: product_dim
-- include: rates
l AS (SELECT DISTINCT ON (line_id) *, upper(trim(currency, ' ')) AS code FROM purchases),
u AS (
    SELECT l.line_id, l.order_id, l.product_id, abs(l.total * r.usd_per_unit) / l.quantity AS unit_price_usd
    FROM l ASOF JOIN rates r ON l.code = r.code AND l.event_date >= r.rate_date
    WHERE l.quantity > 0 AND l.total IS NOT NULL
)
SELECT u.*, d.list_price, unit_price_usd / d.list_price AS ratio
FROM u JOIN prod_dim d USING (product_id)
WHERE d.list_price > 0 AND (unit_price_usd / d.list_price >= 10 OR unit_price_usd / d.list_price <= 0.1)

-- Lines and US dollars per month and class: trusted, or the first reason to leave a line out.
WITH
-- include: customer_dim
-- include: product_dim
-- include: rates
numbered AS (
    SELECT *, upper(trim(currency, ' ')) AS code, row_number() OVER (PARTITION BY line_id) AS copy FROM purchases
),
rated AS (
    SELECT n.*, r.usd_per_unit, n.total * r.usd_per_unit AS usd
    FROM numbered n ASOF LEFT JOIN rates r ON n.code = r.code AND n.event_date >= r.rate_date
),
l AS (
    SELECT rated.*, p.product_id IS NOT NULL AS listed, p.list_price
    FROM rated LEFT JOIN prod_dim p ON rated.product_id = p.product_id
)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month,
       CASE WHEN copy > 1 THEN 'repeated'
            WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM cust_dim WHERE customer_id IS NOT NULL)
                THEN 'unknown_customer'
            WHEN NOT listed THEN 'unknown_product'
            WHEN total IS NULL THEN 'no_amount'
            WHEN usd_per_unit IS NULL THEN 'unknown_currency'
            WHEN quantity > 0 AND list_price > 0
                 AND (abs(usd) / quantity / list_price >= 10 OR abs(usd) / quantity / list_price <= 0.1)
                THEN 'price_outlier'
            ELSE 'trusted' END AS line_class,
       count(*)::BIGINT AS lines, sum(usd) AS amount_usd
FROM l GROUP BY ALL

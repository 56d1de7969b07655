-- Daily revenue, line count and distinct buyers per category, from valid lines with a known product.
WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
valid AS (SELECT p.* FROM purchases p SEMI JOIN known k ON p.customer_id = k.customer_id),
product AS (
    SELECT product_id, category FROM (
        SELECT *, row_number() OVER (
            PARTITION BY product_id
            ORDER BY export_ts DESC, list_price ASC, category ASC NULLS LAST, product_name ASC) AS rn
        FROM products)
    WHERE rn = 1
)
SELECT v.event_date, d.category,
       sum(v.total) AS revenue,
       count(*)::BIGINT AS orders,
       count(DISTINCT v.customer_id)::BIGINT AS buyers
FROM valid v JOIN product d ON v.product_id = d.product_id
GROUP BY v.event_date, d.category

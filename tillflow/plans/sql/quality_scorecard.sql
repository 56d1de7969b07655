-- Rows checked, rows failed and verdict per declared data-quality rule.
WITH r AS (
    SELECT 'not_null' AS rule, 'purchases' AS table_name, 'customer_id' AS column_name, count(*) AS checked, count(*) FILTER (WHERE customer_id IS NULL) AS failed FROM purchases
    UNION ALL SELECT 'not_null', 'purchases', 'total', count(*), count(*) FILTER (WHERE total IS NULL) FROM purchases
    UNION ALL SELECT 'not_null', 'customers', 'email', count(*), count(*) FILTER (WHERE email IS NULL) FROM customers
    UNION ALL SELECT 'not_null', 'clickstream', 'user_id', count(*), count(*) FILTER (WHERE user_id IS NULL) FROM clickstream
    UNION ALL SELECT 'unique', 'customers', 'customer_id', (SELECT count(*) FROM customers),
        (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1))
    UNION ALL SELECT 'unique', 'products', 'product_id', (SELECT count(*) FROM products),
        (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1))
    UNION ALL SELECT 'unique', 'purchases', 'line_id', (SELECT count(*) FROM purchases),
        (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM purchases WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1))
    UNION ALL SELECT 'unique', 'payments', 'payment_id', (SELECT count(*) FROM payments),
        (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1))
    UNION ALL SELECT 'unique', 'clickstream', 'event_id', (SELECT count(*) FROM clickstream),
        (SELECT coalesce(sum(k), 0) FROM (SELECT count(*) AS k FROM clickstream WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1))
    UNION ALL SELECT 'range', 'purchases', 'total', count(*), count(*) FILTER (WHERE total < 0) FROM purchases
    UNION ALL SELECT 'range', 'purchases', 'quantity', count(*), count(*) FILTER (WHERE quantity < 1) FROM purchases
    UNION ALL SELECT 'range', 'payments', 'amount', count(*), count(*) FILTER (WHERE amount < 0) FROM payments
    UNION ALL SELECT 'foreign_key', 'purchases', 'customer_id', count(*),
        count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)) FROM purchases
    UNION ALL SELECT 'foreign_key', 'purchases', 'product_id', count(*),
        count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)) FROM purchases
    UNION ALL SELECT 'foreign_key', 'payments', 'order_id', count(*),
        count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM purchases WHERE order_id IS NOT NULL)) FROM payments
    UNION ALL SELECT 'non_empty', 'customers', NULL, count(*), CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM customers
    UNION ALL SELECT 'non_empty', 'products', NULL, count(*), CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM products
    UNION ALL SELECT 'non_empty', 'purchases', NULL, count(*), CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM purchases
    UNION ALL SELECT 'non_empty', 'clickstream', NULL, count(*), CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM clickstream
    UNION ALL SELECT 'non_empty', 'payments', NULL, count(*), CASE WHEN count(*) = 0 THEN 1 ELSE 0 END FROM payments
)
SELECT rule, table_name, column_name, CAST(checked AS BIGINT) AS checked, CAST(failed AS BIGINT) AS failed,
       failed = 0 AS passed
FROM r

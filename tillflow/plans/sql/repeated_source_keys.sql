-- Key values on more than one row in each raw source (NULL counts as one value).
SELECT 'customers' AS table_name, customer_id AS key_value, count(*)::BIGINT AS rows FROM customers GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'customer_updates', customer_id, count(*)::BIGINT FROM customer_updates GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*)::BIGINT FROM products GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'purchases', line_id, count(*)::BIGINT FROM purchases GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'payments', payment_id, count(*)::BIGINT FROM payments GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'clickstream', event_id, count(*)::BIGINT FROM clickstream GROUP BY 2 HAVING count(*) > 1

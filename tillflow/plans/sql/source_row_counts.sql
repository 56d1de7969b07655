-- Rows per raw source, as loaded to bronze.
SELECT 'customers' AS source, count(*)::BIGINT AS rows FROM customers
UNION ALL SELECT 'customer_updates', count(*)::BIGINT FROM customer_updates
UNION ALL SELECT 'products', count(*)::BIGINT FROM products
UNION ALL SELECT 'purchases', count(*)::BIGINT FROM purchases
UNION ALL SELECT 'payments', count(*)::BIGINT FROM payments
UNION ALL SELECT 'clickstream', count(*)::BIGINT FROM clickstream
UNION ALL SELECT 'fx_rates', count(*)::BIGINT FROM fx_rates

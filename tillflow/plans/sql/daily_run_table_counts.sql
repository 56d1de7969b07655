-- Row count of every table the daily run writes, per layer.
WITH
-- include: silver_counts
gold_counts AS (
    SELECT 'daily_sales' AS table_name,
           (SELECT count(*) FROM (SELECT DISTINCT v.event_date, d.category FROM valid_lines v JOIN prod_dim d USING (product_id)))::BIGINT AS rows
    UNION ALL SELECT 'customer_360', (SELECT count(DISTINCT customer_id) FROM valid_lines)::BIGINT
),
result AS (
    SELECT 'bronze' AS layer, 'customers' AS table_name, (SELECT count(*) FROM customers)::BIGINT AS rows
    UNION ALL SELECT 'bronze', 'customer_updates', (SELECT count(*) FROM customer_updates)::BIGINT
    UNION ALL SELECT 'bronze', 'products', (SELECT count(*) FROM products)::BIGINT
    UNION ALL SELECT 'bronze', 'purchases', (SELECT count(*) FROM purchases)::BIGINT
    UNION ALL SELECT 'bronze', 'payments', (SELECT count(*) FROM payments)::BIGINT
    UNION ALL SELECT 'bronze', 'clickstream', (SELECT count(*) FROM clickstream)::BIGINT
    UNION ALL SELECT 'bronze', 'fx_rates', (SELECT count(*) FROM fx_rates)::BIGINT
    UNION ALL SELECT 'silver', table_name, rows FROM silver_counts
    UNION ALL SELECT 'gold', table_name, rows FROM gold_counts
)
SELECT * FROM result

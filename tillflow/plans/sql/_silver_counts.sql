-- include: customer_dim
-- include: valid_lines
-- include: product_dim
-- include: history
-- include: human_sessions
silver_counts AS (
    SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM history)::BIGINT AS rows
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM prod_dim)::BIGINT
    UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM valid_lines)::BIGINT
    UNION ALL SELECT 'orders_quarantine', (SELECT count(*) FROM purchases)::BIGINT - (SELECT count(*) FROM valid_lines)::BIGINT
    UNION ALL SELECT 'fact_clickstream_sessions', (SELECT count(*) FROM click_sessions)::BIGINT
),

prod_dim AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY export_ts DESC, list_price ASC, category ASC NULLS LAST, product_name ASC) = 1
),

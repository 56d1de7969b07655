-- Product dimension: latest export per product_id; ties to the smallest price, then category.
SELECT product_id, product_name, category, list_price, export_ts
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY export_ts DESC, list_price ASC, category ASC NULLS LAST, product_name ASC) AS rn
    FROM products
)
WHERE rn = 1

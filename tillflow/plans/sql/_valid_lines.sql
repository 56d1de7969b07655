valid_lines AS (
    SELECT p.* FROM purchases p
    WHERE p.customer_id IN (SELECT customer_id FROM cust_dim WHERE customer_id IS NOT NULL)
),

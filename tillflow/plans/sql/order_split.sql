-- Every order line tagged valid (known customer) or quarantined (NULL or unknown customer).
WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)
SELECT p.line_id, p.order_id, p.line_no, p.customer_id, p.product_id, p.event_date,
       p.quantity, p.total, p.currency,
       CASE WHEN k.customer_id IS NULL THEN 'quarantined' ELSE 'valid' END AS status,
       CASE WHEN k.customer_id IS NULL THEN 'orphan_customer_id' END AS reason
FROM purchases p
LEFT JOIN known k ON p.customer_id = k.customer_id

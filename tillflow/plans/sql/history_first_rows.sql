-- First ten versions of customers with more than one version, newest first per customer.
WITH
-- include: customer_dim
-- include: history
multi AS (SELECT customer_id FROM history GROUP BY customer_id HAVING count(*) > 1),
r AS (
    SELECT h.*, row_number() OVER (ORDER BY h.customer_id ASC, h.valid_from DESC) AS rk
    FROM history h WHERE h.customer_id IN (SELECT customer_id FROM multi)
)
SELECT CAST(rk AS INTEGER) AS rank, customer_id, name, email, is_current, valid_from, valid_to FROM r WHERE rk <= 10

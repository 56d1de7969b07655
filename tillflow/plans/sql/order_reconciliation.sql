-- Raw order lines against valid plus quarantined lines.
WITH known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
tagged AS (
    SELECT k.customer_id IS NOT NULL AS ok
    FROM purchases p LEFT JOIN known k ON p.customer_id = k.customer_id
)
SELECT count(*)::BIGINT AS bronze_raw_total,
       count(*) FILTER (WHERE ok)::BIGINT AS silver_good_orders,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS silver_quarantined,
       (count(*) FILTER (WHERE ok) + count(*) FILTER (WHERE NOT ok))::BIGINT AS silver_total_reconciled
FROM tagged

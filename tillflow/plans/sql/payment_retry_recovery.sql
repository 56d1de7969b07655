-- Declined orders, orders recovered by a later capture, recovery rate and minutes to recovery,
-- per month and method of each order's first declined attempt.
WITH pay AS (SELECT DISTINCT ON (payment_id) * FROM payments),
first_decline AS (
    SELECT order_id, paid_at_local AS declined_at, method
    FROM pay WHERE status = 'declined'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY paid_at_local, payment_id) = 1
),
rec AS (
    SELECT f.order_id, min(p.paid_at_local) AS recovered_at
    FROM first_decline f JOIN pay p ON p.order_id = f.order_id
    WHERE p.status = 'captured' AND p.paid_at_local > f.declined_at
    GROUP BY f.order_id
)
SELECT CAST(date_trunc('month', CAST(f.declined_at AS DATE)) AS DATE) AS month, f.method,
       count(*)::BIGINT AS declined_orders, count(r.recovered_at)::BIGINT AS recovered_orders,
       count(r.recovered_at)::DOUBLE / count(*) AS recovery_rate,
       avg(epoch_us(r.recovered_at) - epoch_us(f.declined_at)) / 6e7 AS avg_minutes_to_recovery
FROM first_decline f LEFT JOIN rec r USING (order_id)
GROUP BY ALL

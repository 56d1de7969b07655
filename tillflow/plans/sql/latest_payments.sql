-- One row per payment id: its last received copy.
SELECT payment_id, order_id, customer_id, paid_at_local, time_zone, amount, currency, method, status, received_at, is_fraud
FROM payments
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY received_at DESC) = 1

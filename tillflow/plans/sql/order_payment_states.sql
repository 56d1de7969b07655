-- Per order: lines and total next to payment attempts and captures, with a payment state.
WITH l AS (
    SELECT order_id, count(*) AS lines, sum(total) AS order_total
    FROM (SELECT DISTINCT ON (line_id) * FROM purchases) GROUP BY order_id
),
p AS (
    SELECT order_id, count(*) AS attempts, count(*) FILTER (WHERE status = 'captured') AS captured,
           sum(CASE WHEN status = 'captured' THEN amount END) AS captured_amount
    FROM (SELECT DISTINCT ON (payment_id) * FROM payments) GROUP BY order_id
)
SELECT coalesce(l.order_id, p.order_id) AS order_id, coalesce(l.lines, 0)::BIGINT AS lines, l.order_total,
       coalesce(p.attempts, 0)::BIGINT AS attempts, coalesce(p.captured, 0)::BIGINT AS captured, p.captured_amount,
       CASE WHEN coalesce(l.lines, 0) = 0 THEN 'no_lines'
            WHEN coalesce(p.captured, 0) = 0 THEN 'unpaid'
            WHEN p.captured > 1 THEN 'multiple_captures' ELSE 'paid' END AS state
FROM l FULL OUTER JOIN p ON l.order_id = p.order_id

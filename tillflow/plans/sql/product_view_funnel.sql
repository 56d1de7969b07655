-- Per product: human views, cart adds and purchase events next to valid ordered lines.
WITH
-- include: customer_dim
-- include: valid_lines
ev AS (
    SELECT DISTINCT ON (event_id) event_id, product_id, lower(trim(event_type, ' ')) AS et
    FROM clickstream WHERE is_bot = false AND product_id IS NOT NULL
),
e AS (
    SELECT product_id, count(*) FILTER (WHERE et = 'product_view') AS views, count(*) FILTER (WHERE et = 'add_to_cart') AS carts,
           count(*) FILTER (WHERE et = 'purchase') AS purchase_events
    FROM ev GROUP BY product_id
),
o AS (SELECT product_id, count(*) AS ordered_lines FROM valid_lines GROUP BY product_id)
SELECT coalesce(e.product_id, o.product_id) AS product_id,
       coalesce(e.views, 0)::BIGINT AS views, coalesce(e.carts, 0)::BIGINT AS carts,
       coalesce(e.purchase_events, 0)::BIGINT AS purchase_events,
       coalesce(o.ordered_lines, 0)::BIGINT AS ordered_lines,
       CASE WHEN coalesce(e.views, 0) = 0 THEN NULL ELSE coalesce(e.carts, 0)::DOUBLE / e.views END AS cart_rate
FROM e FULL OUTER JOIN o ON e.product_id = o.product_id

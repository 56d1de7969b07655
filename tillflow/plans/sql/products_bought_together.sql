-- Pairs of products in one valid order, with how often and the lift over chance.
WITH
-- include: customer_dim
-- include: valid_lines
b AS (SELECT DISTINCT order_id, product_id FROM valid_lines),
s AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (
    SELECT x.product_id AS a, y.product_id AS b, count(*) AS n
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT p.a AS product_a, p.b AS product_b, p.n AS orders_both, sa.n AS orders_a, sb.n AS orders_b,
       p.n * (SELECT count(DISTINCT order_id) FROM b) / (sa.n * sb.n) AS lift
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b

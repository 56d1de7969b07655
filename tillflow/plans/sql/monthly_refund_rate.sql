-- Share of valid lines that are returns per month and category.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: product_dim
j AS (SELECT v.*, d.category FROM valid_lines v JOIN prod_dim d USING (product_id))
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, category, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE total < 0)::BIGINT AS refund_lines,
       coalesce(sum(CASE WHEN total < 0 THEN total END), 0.0) AS refund_amount,
       count(*) FILTER (WHERE total < 0)::DOUBLE / count(*) AS refund_rate
FROM j GROUP BY ALL

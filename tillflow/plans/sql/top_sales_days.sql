-- Ten highest-revenue day and category rows of the daily sales mart.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: product_dim
daily AS (
    SELECT v.event_date, d.category, sum(v.total) AS revenue, count(*)::BIGINT AS orders,
           count(DISTINCT v.customer_id)::BIGINT AS buyers
    FROM valid_lines v JOIN prod_dim d USING (product_id)
    GROUP BY v.event_date, d.category
),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, event_date ASC, category ASC NULLS FIRST) AS rk FROM daily)
SELECT CAST(rk AS INTEGER) AS rank, event_date, category, revenue, orders, buyers FROM r WHERE rk <= 10

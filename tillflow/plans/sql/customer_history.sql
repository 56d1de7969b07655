-- Customer dimension with type-2 history after applying the change feed.
WITH
-- include: customer_dim
-- include: history
result AS (SELECT * FROM history)
SELECT * FROM result

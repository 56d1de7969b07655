-- Tables of the silver layer after the daily run, with their row counts.
WITH
-- include: silver_counts
result AS (SELECT table_name, rows FROM silver_counts)
SELECT * FROM result

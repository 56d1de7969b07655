-- Active customers and share of cohort by first-order month and months since.
WITH
-- include: customer_dim
-- include: valid_lines
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(event_date)) AS DATE) AS cohort_month FROM valid_lines GROUP BY customer_id),
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', event_date) AS DATE) AS m FROM valid_lines),
a AS (
    SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.m) AS INTEGER) AS months_since,
           count(*)::BIGINT AS active_customers
    FROM act a JOIN firsts f USING (customer_id) GROUP BY ALL
),
sz AS (SELECT cohort_month, count(*)::BIGINT AS cohort_size FROM firsts GROUP BY ALL)
SELECT a.cohort_month, a.months_since, a.active_customers, sz.cohort_size,
       a.active_customers::DOUBLE / sz.cohort_size AS retention
FROM a JOIN sz USING (cohort_month)

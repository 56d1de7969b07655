-- ROC AUC (ties count half) and average precision of the stand-in score against the churn label.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
scored AS (
    SELECT l.churned AS y, (least(c.recency_days, 300) + (c.customer_id * 37) % 701) / 1000.0 AS s
    FROM labels l JOIN c360 c USING (customer_id)
),
g AS (SELECT s, sum(y)::DOUBLE AS p, sum(1 - y)::DOUBLE AS n FROM scored GROUP BY s),
run AS (
    SELECT s, p, n,
           sum(p) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(n) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
    FROM g
),
tot AS (SELECT sum(p) AS pp, sum(n) AS nn FROM g),
sums AS (SELECT sum(n * (tp - p / 2.0)) AS auc_num, sum(p * tp / (tp + fp)) AS ap_num FROM run)
SELECT CAST(pp + nn AS BIGINT) AS customers, CAST(pp AS BIGINT) AS positives,
       CASE WHEN pp > 0 AND nn > 0 THEN auc_num / (pp * nn) END AS roc_auc,
       CASE WHEN pp > 0 AND nn > 0 THEN ap_num / pp END AS average_precision
FROM tot, sums

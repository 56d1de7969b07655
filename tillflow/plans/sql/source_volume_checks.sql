-- Rows per source and day next to the median of the same weekday in the four weeks before.
WITH counts AS (
    SELECT 'purchases' AS source, event_date AS day, count(*) AS n FROM purchases GROUP BY ALL
    UNION ALL
    SELECT 'payments', CAST(received_at AT TIME ZONE 'UTC' AS DATE), count(*) FROM payments GROUP BY ALL
    UNION ALL
    SELECT 'clickstream', CAST(received_ts AT TIME ZONE 'UTC' AS DATE), count(*) FROM clickstream GROUP BY ALL
),
spans AS (SELECT source, min(day) AS first_day, max(day) AS last_day FROM counts GROUP BY source),
days AS (
    SELECT source, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
),
filled AS (SELECT d.source, d.first_day, d.day, coalesce(c.n, 0) AS n FROM days d LEFT JOIN counts c USING (source, day)),
expected AS (
    SELECT f.source, f.day, f.n, median(p.n) AS usual
    FROM filled f JOIN filled p ON f.source = p.source AND f.day - p.day IN (7, 14, 21, 28)
    WHERE f.day - f.first_day >= 28
    GROUP BY f.source, f.day, f.n
)
SELECT source, day, n::BIGINT AS rows, usual::DOUBLE AS expected, n < usual / 2 OR n > usual * 2 AS alert FROM expected

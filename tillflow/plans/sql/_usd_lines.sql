usd_lines AS (
    SELECT l.*, l.total * r.usd_per_unit AS usd, CAST(date_trunc('month', l.event_date) AS DATE) AS month
    FROM (SELECT *, upper(trim(currency, ' ')) AS code FROM valid_lines) l
    ASOF LEFT JOIN rates r ON l.code = r.code AND l.event_date >= r.rate_date
),

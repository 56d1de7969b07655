-- Order lines converted to US dollars with the latest rate at or before their date.
WITH
-- include: rates
l AS (SELECT *, upper(trim(currency, ' ')) AS code FROM purchases)
SELECT l.line_id, l.order_id, l.event_date, l.code AS currency, l.total, r.usd_per_unit,
       l.total * r.usd_per_unit AS total_usd,
       CASE WHEN r.usd_per_unit IS NULL THEN 'unknown_currency' END AS reason
FROM l ASOF LEFT JOIN rates r ON l.code = r.code AND l.event_date >= r.rate_date

-- Lines (each line id once) and amount per order date and currency code.
WITH l AS (SELECT DISTINCT ON (line_id) * FROM purchases)
SELECT event_date, upper(trim(currency, ' ')) AS currency, count(*)::BIGINT AS lines, sum(total) AS amount
FROM l GROUP BY ALL

-- Order lines in the typed schema with the reason a line fails, if any.
SELECT line_id, order_id, line_no, customer_id, product_id, event_date, quantity,
       CAST(total AS DECIMAL(18, 2)) AS total,
       upper(trim(currency, ' ')) AS currency,
       CASE WHEN upper(trim(currency, ' ')) IS NULL
                 OR NOT regexp_full_match(upper(trim(currency, ' ')), '[A-Z]{3}') THEN 'bad_currency'
            WHEN quantity IS NULL OR quantity < 1 THEN 'bad_quantity' END AS reason
FROM purchases

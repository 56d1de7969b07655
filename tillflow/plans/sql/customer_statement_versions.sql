-- Customer versions from export rows and feed changes, each true as of its own time.
WITH stated AS (
    SELECT customer_id, name, email, country, export_ts AS stated_at FROM customers
    UNION ALL
    SELECT customer_id, name, email, country, changed_at FROM customer_updates
), cleaned AS (
    SELECT customer_id, stated_at,
           array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country
    FROM stated WHERE customer_id IS NOT NULL
), single AS (
    SELECT * FROM cleaned
    QUALIFY row_number() OVER (PARTITION BY customer_id, stated_at
                               ORDER BY email ASC NULLS LAST, name ASC NULLS LAST, country ASC NULLS LAST) = 1
), opening AS (
    SELECT * FROM single
    WINDOW w AS (PARTITION BY customer_id ORDER BY stated_at)
    QUALIFY lag(stated_at) OVER w IS NULL OR email IS DISTINCT FROM lag(email) OVER w OR name IS DISTINCT FROM lag(name) OVER w
)
SELECT customer_id, name, email, country, stated_at AS valid_from,
       lead(stated_at) OVER w AS valid_to,
       lead(stated_at) OVER w IS NULL AS is_current
FROM opening WINDOW w AS (PARTITION BY customer_id ORDER BY stated_at)

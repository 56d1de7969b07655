-- Customer dimension: normalized latest export per customer_id, opened at the load time.
WITH norm AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country,
           signup_date,
           export_ts
    FROM customers
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY export_ts DESC NULLS LAST, email ASC NULLS LAST, name ASC NULLS LAST,
                 country ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn
    FROM norm
)
SELECT customer_id, name, email, country, signup_date, export_ts,
       true AS is_current,
       TIMESTAMPTZ '2026-01-05 00:00:00+00' AS valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to
FROM ranked
WHERE rn = 1

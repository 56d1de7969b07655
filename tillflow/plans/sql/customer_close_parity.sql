-- Open customer versions closed at 2026-06-01 when the latest staged email or name differs (plain <>).
WITH norm AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country,
           signup_date, export_ts
    FROM customers
), dim AS (
    SELECT customer_id, name, email, country, signup_date, export_ts, true AS is_current,
           TIMESTAMPTZ '2026-01-05 00:00:00+00' AS valid_from, CAST(NULL AS TIMESTAMPTZ) AS valid_to
    FROM norm
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY export_ts DESC NULLS LAST, email ASC NULLS LAST, name ASC NULLS LAST,
                 country ASC NULLS LAST, signup_date ASC NULLS LAST) = 1
), staged AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country,
           changed_at
    FROM customer_updates
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY changed_at DESC, lower(trim(email, ' ')) ASC NULLS LAST,
                 array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                                lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') ASC NULLS LAST,
                 upper(trim(country, ' ')) ASC NULLS LAST) = 1
)
SELECT d.customer_id, d.name, d.email, d.country, d.signup_date, d.export_ts,
       CASE WHEN d.is_current AND (d.email <> s.email OR d.name <> s.name) THEN false ELSE d.is_current END AS is_current,
       d.valid_from,
       CASE WHEN d.is_current AND (d.email <> s.email OR d.name <> s.name)
            THEN TIMESTAMPTZ '2026-06-01 00:00:00+00' ELSE d.valid_to END AS valid_to
FROM dim d LEFT JOIN staged s ON d.customer_id = s.customer_id

cust_norm AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country,
           signup_date, export_ts
    FROM customers
),
cust_dim AS (
    SELECT * FROM cust_norm
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY export_ts DESC NULLS LAST, email ASC NULLS LAST, name ASC NULLS LAST,
                 country ASC NULLS LAST, signup_date ASC NULLS LAST) = 1
),

hist_dim AS (
    SELECT customer_id, name, email, country, signup_date, export_ts,
           TIMESTAMPTZ '2026-01-05 00:00:00+00' AS valid_from
    FROM cust_dim
),
feed AS (
    SELECT customer_id, name, email, country, changed_at FROM (
        SELECT customer_id,
               array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                              lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
               lower(trim(email, ' ')) AS email,
               upper(trim(country, ' ')) AS country,
               changed_at
        FROM customer_updates)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, changed_at
        ORDER BY email ASC NULLS LAST, name ASC NULLS LAST, country ASC NULLS LAST) = 1
), seq AS (
    SELECT customer_id, name, email, country, signup_date, export_ts, valid_from AS ts, 0 AS ord FROM hist_dim
    UNION ALL
    SELECT f.customer_id, f.name, f.email, f.country, NULL, NULL, f.changed_at, 1
    FROM feed f LEFT JOIN hist_dim d ON f.customer_id = d.customer_id
    WHERE d.customer_id IS NULL OR f.changed_at <> d.valid_from
), marked AS (
    SELECT *,
           lag(email) OVER w AS pe, lag(name) OVER w AS pn, lag(ord) OVER w AS po,
           max(CASE WHEN ord = 0 THEN signup_date END) OVER (PARTITION BY customer_id) AS su,
           max(CASE WHEN ord = 0 THEN export_ts END) OVER (PARTITION BY customer_id) AS ex
    FROM seq
    WINDOW w AS (PARTITION BY customer_id ORDER BY ts)
), counted AS (
    SELECT * FROM marked
    WHERE ord = 0 OR po IS NULL OR email IS DISTINCT FROM pe OR name IS DISTINCT FROM pn
),
history AS (
    SELECT customer_id, name, email, country, su AS signup_date, ex AS export_ts,
           (lead(ts) OVER w) IS NULL AS is_current,
           ts AS valid_from,
           lead(ts) OVER w AS valid_to
    FROM counted
    WINDOW w AS (PARTITION BY customer_id ORDER BY ts)
),

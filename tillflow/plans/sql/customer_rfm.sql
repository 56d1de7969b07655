-- Customer 360: recency, frequency and monetary value per ordering customer, with current name and country.
WITH norm AS (
    SELECT customer_id,
           array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
                                          lambda w: upper(left(w, 1)) || substr(w, 2)), ' ') AS name,
           lower(trim(email, ' ')) AS email,
           upper(trim(country, ' ')) AS country,
           signup_date, export_ts
    FROM customers
), dim AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY customer_id
            ORDER BY export_ts DESC NULLS LAST, email ASC NULLS LAST, name ASC NULLS LAST,
                     country ASC NULLS LAST, signup_date ASC NULLS LAST) AS rn
        FROM norm)
    WHERE rn = 1
), valid AS (
    SELECT p.* FROM purchases p SEMI JOIN dim d ON p.customer_id = d.customer_id
), rfm AS (
    SELECT customer_id,
           CAST(DATE '2026-01-01' - max(event_date) AS INTEGER) AS recency_days,
           count(*)::BIGINT AS frequency,
           sum(total) AS monetary
    FROM valid GROUP BY customer_id
)
SELECT r.customer_id, r.recency_days, r.frequency, r.monetary, d.name, d.country
FROM rfm r LEFT JOIN dim d ON r.customer_id = d.customer_id

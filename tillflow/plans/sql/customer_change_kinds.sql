-- Feed changes per UTC day by what they changed against the open version before them.
WITH
-- include: customer_dim
-- include: history
kinds AS (
    SELECT *,
           (ord = 0 OR po IS NULL OR email IS DISTINCT FROM pe OR name IS DISTINCT FROM pn) AS counted_row
    FROM marked
),
carry AS (
    SELECT *,
           last_value(CASE WHEN counted_row THEN {'c': country} END IGNORE NULLS) OVER (
               PARTITION BY customer_id ORDER BY ts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_country
    FROM kinds
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS change_date,
       CASE WHEN po IS NULL THEN 'new_key'
            WHEN email IS DISTINCT FROM pe AND name IS DISTINCT FROM pn THEN 'email_and_name'
            WHEN email IS DISTINCT FROM pe THEN 'email'
            WHEN name IS DISTINCT FROM pn THEN 'name'
            WHEN country IS DISTINCT FROM open_country.c THEN 'country_only'
            ELSE 'no_change' END AS kind,
       count(*)::BIGINT AS changes
FROM carry WHERE ord = 1 GROUP BY ALL

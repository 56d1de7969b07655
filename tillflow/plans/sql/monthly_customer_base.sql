-- Standing customer versions per country at the start of each month.
WITH
-- include: customer_dim
-- include: history
m AS (SELECT make_date(2026, x::INT, 1) AS as_of, make_timestamptz(2026, x, 1, 0, 0, 0, 'UTC') AS moment FROM range(2, 8) t(x))
SELECT as_of, country, count(*)::BIGINT AS customers, count(*) FILTER (WHERE email IS NULL)::BIGINT AS without_email,
       count(*) FILTER (WHERE valid_from > TIMESTAMPTZ '2026-01-05 00:00:00+00')::BIGINT AS changed
FROM history JOIN m ON valid_from <= moment AND (valid_to IS NULL OR valid_to > moment)
GROUP BY as_of, country

rates AS (
    SELECT DISTINCT upper(trim(currency, ' ')) AS code, rate_date, usd_per_unit FROM fx_rates
),

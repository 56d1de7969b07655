-- Dashboard serving rows: RFM, stand-in probability (odd ids only), prediction and status, NULLs filled.
WITH
-- include: customer_dim
-- include: valid_lines
-- include: c360
-- include: dashboard_feed
result AS (SELECT * FROM feed)
SELECT * FROM result

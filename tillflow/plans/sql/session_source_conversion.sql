-- Sessions and purchasing sessions per utm_source of each human session's landing page.
WITH
-- include: human_sessions
landing AS (
    SELECT user_id, session_no, page_url FROM click_sessions
    QUALIFY row_number() OVER (PARTITION BY user_id, session_no ORDER BY event_ts, event_id, received_ts) = 1
),
bought AS (
    SELECT user_id, session_no, max(CASE WHEN lower(trim(event_type, ' ')) = 'purchase' THEN 1 ELSE 0 END) AS b
    FROM click_sessions GROUP BY user_id, session_no
),
s AS (
    SELECT CASE WHEN l.page_url IS NULL THEN '(unknown)'
                WHEN regexp_extract(l.page_url, '[?&]utm_source=([^&#]*)', 1) = '' THEN '(direct)'
                ELSE regexp_extract(l.page_url, '[?&]utm_source=([^&#]*)', 1) END AS source,
           b.b
    FROM landing l JOIN bought b USING (user_id, session_no)
)
SELECT source, count(*)::BIGINT AS sessions, sum(b)::BIGINT AS purchase_sessions, sum(b)::DOUBLE / count(*) AS conversion_rate
FROM s GROUP BY source

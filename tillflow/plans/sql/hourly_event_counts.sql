-- Hourly counts per event type of unique events not over an hour late.
WITH
-- include: on_time_firsts
h AS (
    SELECT date_trunc('hour', event_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
           lower(trim(event_type, ' ')) AS event_type, is_bot
    FROM kept_events
)
SELECT window_start, event_type, count(*)::BIGINT AS events, count(*) FILTER (WHERE is_bot = false)::BIGINT AS human_events
FROM h GROUP BY ALL

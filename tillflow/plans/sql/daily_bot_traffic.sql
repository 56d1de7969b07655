-- Daily clickstream rows, bot-flagged, unflagged and anonymous rows, and bot share.
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE is_bot = true)::BIGINT AS bot_events, count(*) FILTER (WHERE is_bot IS NULL)::BIGINT AS unknown_events,
       count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS anonymous_events,
       count(*) FILTER (WHERE is_bot = true)::DOUBLE / count(*) AS bot_share
FROM clickstream GROUP BY ALL

-- Per UTC event day: events, arrivals later than 5 minutes, 1 hour and 1 day, and the worst delay.
WITH c AS (
    SELECT DISTINCT ON (event_id, received_ts) event_ts,
           (epoch_us(received_ts) - epoch_us(event_ts)) / 1e6 AS lag
    FROM clickstream
)
SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE lag > 300)::BIGINT AS late_5m, count(*) FILTER (WHERE lag > 3600)::BIGINT AS late_1h,
       count(*) FILTER (WHERE lag > 86400)::BIGINT AS late_1d, max(lag) AS max_lag_seconds
FROM c GROUP BY ALL

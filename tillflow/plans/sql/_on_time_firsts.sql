firsts AS (
    SELECT * FROM clickstream
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_ts) = 1
),
kept_events AS (
    SELECT * FROM firsts WHERE epoch_us(received_ts) - epoch_us(event_ts) <= 3600000000
),

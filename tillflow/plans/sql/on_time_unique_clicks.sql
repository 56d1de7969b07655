-- One row per event id: its earliest received copy, kept when it arrived at most an hour late.
WITH
-- include: on_time_firsts
result AS (SELECT * FROM kept_events)
SELECT * FROM result

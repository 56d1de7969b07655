-- On-time sessions that ended over 5400 s before the latest on-time human event, in whole seconds.
WITH
-- include: on_time_sessions
latest AS (SELECT max(session_end) AS at FROM sessions)
SELECT s.* FROM sessions s, latest
WHERE floor(epoch(latest.at)) - floor(epoch(s.session_end)) > 5400

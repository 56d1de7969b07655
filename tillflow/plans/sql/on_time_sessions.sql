-- Sessions of human users from rows at most an hour late, split where whole-second times are over 1800 s apart.
WITH
-- include: on_time_sessions
kept AS (SELECT * FROM sessions)
SELECT * FROM kept

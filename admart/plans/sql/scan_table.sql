-- The session log as stored.
SELECT * FROM release_session_log

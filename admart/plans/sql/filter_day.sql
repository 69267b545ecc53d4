-- Rows of the latest day.
SELECT * FROM release_session_log WHERE bdp_day = (SELECT max(bdp_day) FROM release_session_log)

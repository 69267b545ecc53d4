-- The session log through a list of expressions.
SELECT release_session, release_status, device_num, lower(trim(sources)) AS source_name, ct // 1000 AS ct_seconds, bdp_day
FROM release_session_log

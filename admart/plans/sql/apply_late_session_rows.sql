-- The session log with each distinct late row that is not already in it (null equal to null) added once.
SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
FROM release_session_log
UNION ALL
(
    SELECT DISTINCT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
    FROM release_session_late
    EXCEPT
    SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
    FROM release_session_log
)

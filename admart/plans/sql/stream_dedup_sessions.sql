-- Each distinct session-log row once (null equal to null).
SELECT DISTINCT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
FROM release_session_log

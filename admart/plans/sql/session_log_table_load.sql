-- The session log as loaded into its table: every row as often as it occurs.
SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
FROM release_session_log

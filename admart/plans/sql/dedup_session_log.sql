-- Distinct session-log rows with their number of copies.
SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day, count(*) AS copies FROM release_session_log GROUP BY ALL

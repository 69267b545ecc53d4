-- Exposure detail: stage '03' rows without the payload.
SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
FROM release_session_log
WHERE release_status = '03'

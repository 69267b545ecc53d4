-- First ten rows of the channel customer table in key order, nulls first.
SELECT sources, channels, device_type, count(DISTINCT device_num) AS user_count, count(device_num) AS total_count, bdp_day
FROM release_session_log
WHERE release_status = '01'
GROUP BY bdp_day, sources, channels, device_type
ORDER BY bdp_day ASC NULLS FIRST, sources ASC NULLS FIRST, channels ASC NULLS FIRST, device_type ASC NULLS FIRST
LIMIT 10

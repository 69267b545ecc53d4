-- Channel customer counts as stored after rewriting the latest day alone.
SELECT sources, channels, device_type,
       count(DISTINCT device_num) AS user_count,
       count(device_num) AS total_count,
       bdp_day
FROM release_session_log
WHERE release_status = '01'
GROUP BY bdp_day, sources, channels, device_type

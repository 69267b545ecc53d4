-- Distinct sessions and devices per day, channel key and stage.
SELECT bdp_day, sources, channels, device_type, release_status,
       count(DISTINCT release_session) AS sessions, count(DISTINCT device_num) AS devices
FROM release_session_log
WHERE release_status IN ('00','01','02','03','04','05','06')
GROUP BY ALL

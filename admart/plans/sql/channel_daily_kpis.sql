-- Customer, exposed and clicking devices and registered sessions per day and channel key.
SELECT bdp_day, sources, channels, device_type,
       count(DISTINCT CASE WHEN release_status = '01' THEN device_num END) AS customers,
       count(DISTINCT CASE WHEN release_status = '03' THEN device_num END) AS exposed,
       count(DISTINCT CASE WHEN release_status = '04' THEN device_num END) AS clickers,
       count(DISTINCT CASE WHEN release_status = '06' THEN release_session END) AS registrations
FROM release_session_log
WHERE release_status IN ('01', '03', '04', '06')
GROUP BY ALL

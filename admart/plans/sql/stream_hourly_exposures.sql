-- Exposure rows and distinct devices per UTC event hour and channel key.
SELECT make_timestamp(CAST(floor(ct / 3600000.0) AS BIGINT) * 3600000000) AS hour_start,
       sources, channels, device_type,
       count(*) AS exposures,
       count(DISTINCT device_num) AS devices
FROM release_session_log
WHERE release_status = '03' AND ct IS NOT NULL
GROUP BY ALL

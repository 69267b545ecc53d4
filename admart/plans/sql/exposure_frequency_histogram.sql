-- Per day, devices exposed exactly n times.
WITH d AS (
    SELECT bdp_day, device_num, count(*) AS n FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL GROUP BY ALL
)
SELECT bdp_day, n AS exposures_per_device, count(*) AS devices FROM d GROUP BY ALL

-- Distinct exposed devices per day and channel key over the seven days ending that day.
WITH days AS (SELECT DISTINCT bdp_day FROM release_session_log),
e AS (
    SELECT DISTINCT bdp_day, sources, channels, device_type, device_num FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL
)
SELECT d.bdp_day, e.sources, e.channels, e.device_type, count(DISTINCT e.device_num) AS reach_7d
FROM days d JOIN e
  ON CAST(e.bdp_day AS DATE) BETWEEN CAST(d.bdp_day AS DATE) - 6 AND CAST(d.bdp_day AS DATE)
GROUP BY ALL

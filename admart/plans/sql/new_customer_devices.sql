-- Per day, customer devices seen for the first time and seen before.
WITH r AS (SELECT DISTINCT bdp_day, device_num FROM release_session_log WHERE release_status = '01' AND device_num IS NOT NULL),
f AS (SELECT device_num, min(bdp_day) AS first_day FROM r GROUP BY ALL)
SELECT r.bdp_day, count(*) FILTER (WHERE f.first_day = r.bdp_day) AS new_devices,
       count(*) FILTER (WHERE f.first_day < r.bdp_day) AS returning_devices
FROM r JOIN f USING (device_num) GROUP BY ALL

-- Customer devices by first-day cohort back as customers on each of the next seven days.
WITH r AS (SELECT DISTINCT bdp_day, device_num FROM release_session_log WHERE release_status = '01' AND device_num IS NOT NULL),
f AS (SELECT device_num, min(bdp_day) AS cohort_day FROM r GROUP BY ALL),
grid AS (SELECT DISTINCT cohort_day, CAST(k AS INTEGER) AS day_offset FROM f, range(0, 8) t(k)),
hits AS (
    SELECT f.cohort_day, CAST(date_diff('day', CAST(f.cohort_day AS DATE), CAST(r.bdp_day AS DATE)) AS INTEGER) AS day_offset,
           count(*) AS devices
    FROM r JOIN f USING (device_num) GROUP BY ALL
)
SELECT g.cohort_day, g.day_offset, coalesce(h.devices, 0) AS devices
FROM grid g LEFT JOIN hits h USING (cohort_day, day_offset)

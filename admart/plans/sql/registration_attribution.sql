-- Registrations credited to the source and channel of the device's earliest exposure
-- in the seven days up to the registration (ties: smallest source, then channel, nulls first).
WITH r AS (
    SELECT row_number() OVER () AS rid, bdp_day, device_num, ct
    FROM release_session_log
    WHERE release_status = '06' AND device_num IS NOT NULL AND ct IS NOT NULL
),
e AS (
    SELECT device_num, ct, sources, channels
    FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL AND ct IS NOT NULL
),
m AS (
    SELECT r.rid, r.bdp_day, e.ct AS touch_ct, e.sources, e.channels,
           row_number() OVER (PARTITION BY r.rid ORDER BY e.ct, e.sources NULLS FIRST, e.channels NULLS FIRST) AS k
    FROM r LEFT JOIN e ON e.device_num = r.device_num AND e.ct BETWEEN r.ct - 604800000 AND r.ct
)
SELECT bdp_day,
       CASE WHEN touch_ct IS NULL THEN 'none' ELSE sources END AS sources,
       CASE WHEN touch_ct IS NULL THEN 'none' ELSE channels END AS channels,
       count(*) AS registrations
FROM m
WHERE k = 1
GROUP BY ALL

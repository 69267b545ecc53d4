-- Registrations credited to the ad and creative of the device's earliest exposure in the seven days
-- up to the registration (ties: smallest source, channel, ad, creative, nulls first).
WITH r AS (
    SELECT row_number() OVER () AS rid, bdp_day, device_num, ct
    FROM release_session_log
    WHERE release_status = '06' AND device_num IS NOT NULL AND ct IS NOT NULL
),
e AS (
    SELECT device_num, ct, sources, channels,
           CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid,
           CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.matter_id') END END AS matter_id
    FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL AND ct IS NOT NULL
),
m AS (
    SELECT r.rid, r.bdp_day, e.ct AS touch_ct, e.aid, e.matter_id,
           row_number() OVER (PARTITION BY r.rid ORDER BY e.ct, e.sources NULLS FIRST, e.channels NULLS FIRST,
                              e.aid NULLS FIRST, e.matter_id NULLS FIRST) AS k
    FROM r LEFT JOIN e ON e.device_num = r.device_num AND e.ct BETWEEN r.ct - 604800000 AND r.ct
)
SELECT bdp_day,
       CASE WHEN touch_ct IS NULL THEN 'none' ELSE aid END AS aid,
       CASE WHEN touch_ct IS NULL THEN 'none' ELSE matter_id END AS matter_id,
       count(*) AS registrations
FROM m
WHERE k = 1
GROUP BY ALL

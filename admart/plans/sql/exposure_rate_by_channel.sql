-- Distinct exposed devices per day and channel key, over the customer devices of the key.
WITH r AS (
    SELECT bdp_day, sources, channels, device_type, count(DISTINCT device_num) AS exposure_count
    FROM release_session_log
    WHERE release_status = '03'
    GROUP BY ALL
),
u AS (
    SELECT bdp_day, sources, channels, device_type, count(DISTINCT device_num) AS user_count
    FROM release_session_log
    WHERE release_status = '01'
    GROUP BY ALL
)
SELECT r.sources, r.channels, r.device_type, r.exposure_count,
       ((2000 * r.exposure_count + u.user_count) // (2 * nullif(u.user_count, 0)))::DOUBLE / 1000 AS exposure_rates,
       r.bdp_day
FROM r LEFT JOIN u
  ON r.bdp_day = u.bdp_day AND r.sources = u.sources AND r.channels = u.channels AND r.device_type = u.device_type

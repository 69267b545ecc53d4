-- Distinct exposed devices per day and full segment of joined (exposure, customer) pairs,
-- over the segment's customer devices.
WITH cd AS (
    SELECT
        release_session, device_num, device_type, sources, channels, bdp_day,
        CAST(year(TRY_CAST(bdp_day AS DATE)) - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age,
        CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
        area_code
    FROM (
        SELECT release_session, device_num, device_type, sources, channels, bdp_day,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.area_code') END END AS area_code
        FROM release_session_log
        WHERE release_status = '01'
    )
),
seg AS (
    SELECT bdp_day, release_session, sources, channels, device_type,
        CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3'
             WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range,
           gender, area_code, device_num
    FROM cd
),
leaf AS (
    SELECT bdp_day, sources, channels, device_type, age_range, gender, area_code,
           count(DISTINCT device_num) AS user_count
    FROM seg
    GROUP BY ALL
),
e AS (
    SELECT * FROM release_session_log WHERE release_status = '03' AND release_session IS NOT NULL
),
r AS (
    SELECT e.bdp_day, e.sources, e.channels, e.device_type, s.age_range, s.gender, s.area_code,
           count(DISTINCT e.device_num) AS exposure_count
    FROM e JOIN seg s ON e.bdp_day = s.bdp_day AND e.release_session = s.release_session
    GROUP BY ALL
)
SELECT r.sources, r.channels, r.device_type, r.age_range, r.gender, r.area_code, r.exposure_count,
       ((2000 * r.exposure_count + l.user_count) // (2 * nullif(l.user_count, 0)))::DOUBLE / 1000 AS exposure_rates,
       r.bdp_day
FROM r LEFT JOIN leaf l
  ON r.bdp_day = l.bdp_day AND r.sources = l.sources AND r.channels = l.channels AND r.device_type = l.device_type
 AND r.age_range = l.age_range AND r.gender = l.gender AND r.area_code = l.area_code

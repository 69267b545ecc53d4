-- Exposure reach and rate for every subset of the segment columns.
WITH cd AS (
    SELECT release_session, device_num, device_type, sources, channels, bdp_day, idcard,
           CAST(year(TRY_CAST(bdp_day AS DATE)) - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age, CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender,
           area_code, longitude, latitude, model_code, model_version
    FROM (
        SELECT release_session, device_num, device_type, sources, channels, bdp_day,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.area_code') END END AS area_code,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.longitude') END END AS longitude,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.latitude') END END AS latitude,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.model_code') END END AS model_code,
               CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.model_version') END END AS model_version
        FROM release_session_log
        WHERE release_status = '01'
    )
),
seg AS (
    SELECT bdp_day, release_session, sources, channels, device_type, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range, gender, area_code, device_num
    FROM cd
),
cube AS (
    SELECT sources, channels, device_type, age_range, gender, area_code, count(DISTINCT device_num) AS user_count,
           CAST(GROUPING_ID(sources, channels, device_type, age_range, gender, area_code) AS BIGINT) AS grouping_id, bdp_day
    FROM seg GROUP BY bdp_day, CUBE (sources, channels, device_type, age_range, gender, area_code)
),
e AS (SELECT * FROM release_session_log WHERE release_status = '03' AND release_session IS NOT NULL),
pairs AS (
    SELECT e.bdp_day, e.sources, e.channels, e.device_type, s.age_range, s.gender, s.area_code, e.device_num
    FROM e JOIN seg s ON e.bdp_day = s.bdp_day AND e.release_session = s.release_session
),
r AS (
    SELECT sources, channels, device_type, age_range, gender, area_code,
           CAST(GROUPING_ID(sources, channels, device_type, age_range, gender, area_code) AS BIGINT) AS grouping_id,
           count(DISTINCT device_num) AS exposure_count, bdp_day
    FROM pairs GROUP BY bdp_day, CUBE (sources, channels, device_type, age_range, gender, area_code)
)
SELECT r.sources, r.channels, r.device_type, r.age_range, r.gender, r.area_code, r.grouping_id, r.exposure_count,
       ((2000 * r.exposure_count + c.user_count) // (2 * nullif(c.user_count, 0)))::DOUBLE / 1000 AS exposure_rates,
       r.bdp_day
FROM r LEFT JOIN cube c
  ON r.bdp_day = c.bdp_day AND r.grouping_id = c.grouping_id
 AND r.sources IS NOT DISTINCT FROM c.sources AND r.channels IS NOT DISTINCT FROM c.channels
 AND r.device_type IS NOT DISTINCT FROM c.device_type AND r.age_range IS NOT DISTINCT FROM c.age_range
 AND r.gender IS NOT DISTINCT FROM c.gender AND r.area_code IS NOT DISTINCT FROM c.area_code

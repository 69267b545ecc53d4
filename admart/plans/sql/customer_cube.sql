-- Distinct customer devices and device rows for every subset of the six segment columns.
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
    SELECT bdp_day, sources, channels, device_type,
        CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3'
             WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range,
           gender, area_code, device_num
    FROM cd
)
SELECT sources, channels, device_type, age_range, gender, area_code,
       count(DISTINCT device_num) AS user_count,
       count(device_num) AS total_count,
       CAST(GROUPING_ID(sources, channels, device_type, age_range, gender, area_code) AS BIGINT) AS grouping_id,
       bdp_day
FROM seg
GROUP BY bdp_day, CUBE (sources, channels, device_type, age_range, gender, area_code)

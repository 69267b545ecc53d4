-- Exposed and clicked target sessions per day and demographic segment.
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
    SELECT DISTINCT bdp_day, release_session, CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END AS age_range, gender, area_code
    FROM cd WHERE release_session IS NOT NULL
),
act AS (
    SELECT bdp_day, release_session, bool_or(release_status = '03') AS e, bool_or(release_status = '04') AS c
    FROM release_session_log WHERE release_session IS NOT NULL
    GROUP BY ALL
)
SELECT s.bdp_day, s.age_range, s.gender, s.area_code, count(*) AS exposed,
       count(*) FILTER (WHERE a.c) AS clicked, (count(*) FILTER (WHERE a.c)) / count(*) AS ctr
FROM seg s JOIN act a ON s.bdp_day = a.bdp_day AND s.release_session = a.release_session
WHERE a.e
GROUP BY ALL

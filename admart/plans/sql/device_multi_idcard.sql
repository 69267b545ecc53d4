-- Devices whose customer rows carry more than one distinct id card.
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
)
SELECT device_num, count(DISTINCT idcard) AS idcards, count(*) AS row_count, min(bdp_day) AS first_day, max(bdp_day) AS last_day
FROM cd WHERE device_num IS NOT NULL GROUP BY device_num HAVING count(DISTINCT idcard) > 1

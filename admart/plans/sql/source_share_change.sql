-- Per day and source: share of customer devices and its change from the previous day.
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
r AS (SELECT * FROM cd WHERE device_num IS NOT NULL),
dd AS (SELECT bdp_day, count(DISTINCT device_num) AS day_devices FROM r GROUP BY ALL),
days AS (SELECT bdp_day, lag(bdp_day) OVER (ORDER BY bdp_day) AS prev_day FROM dd),
s AS (
    SELECT r.bdp_day, r.sources, count(DISTINCT r.device_num) AS devices
    FROM r GROUP BY ALL
),
sh AS (SELECT s.*, s.devices / dd.day_devices AS share FROM s JOIN dd USING (bdp_day))
SELECT c.bdp_day, c.sources, c.devices, c.share, p.share AS prev_share, c.share - p.share AS share_change
FROM sh c JOIN days USING (bdp_day)
LEFT JOIN sh p ON p.bdp_day = days.prev_day AND p.sources IS NOT DISTINCT FROM c.sources

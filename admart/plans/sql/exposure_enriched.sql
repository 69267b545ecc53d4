-- Exposures paired with the same day's target-customer rows of the same session,
-- with payload fields, elapsed-day age and gender label from the customer.
WITH c AS (
    SELECT
        bdp_day, release_session,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.area_code') END END AS area_code,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.longitude') END END AS longitude,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.latitude') END END AS latitude,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.matter_id') END END AS matter_id,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.model_code') END END AS model_code,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.model_version') END END AS model_version,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid,
    FROM release_session_log
    WHERE release_status = '01' AND release_session IS NOT NULL
),
e AS (
    SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day
    FROM release_session_log
    WHERE release_status = '03' AND release_session IS NOT NULL
)
SELECT
    e.release_session, e.release_status, e.device_num, e.device_type, e.sources, e.channels, c.idcard,
    CAST(floor(date_diff('day', TRY_STRPTIME(substr(c.idcard, 7, 8), '%Y%m%d')::DATE, TRY_CAST(e.bdp_day AS DATE)) / 365.0) AS INTEGER) AS age,
    CASE WHEN substr(c.idcard, 17, 1) IN ('1', '3', '5', '7', '9') THEN '男'
         WHEN substr(c.idcard, 17, 1) IN ('0', '2', '4', '6', '8') THEN '女' END AS gender,
    c.area_code, c.longitude, c.latitude, c.matter_id, c.model_code, c.model_version, c.aid, e.ct, e.bdp_day
FROM e JOIN c ON e.bdp_day = c.bdp_day AND e.release_session = c.release_session

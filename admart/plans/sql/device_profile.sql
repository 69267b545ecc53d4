-- Each device's latest known attributes: per column the value with the largest time, then the larger value.
WITH c AS (
    SELECT
        release_session, release_status, device_num, device_type, sources, channels,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.area_code') END END AS area_code,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.longitude') END END AS longitude,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.latitude') END END AS latitude,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.matter_id') END END AS matter_id,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.model_code') END END AS model_code,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.model_version') END END AS model_version,
        CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid,
        ct, bdp_day
    FROM release_session_log
    WHERE release_status = '01'
)
SELECT device_num,
       arg_max(device_type, (coalesce(ct, -9223372036854775808), device_type)) FILTER (WHERE device_type IS NOT NULL) AS device_type,
       arg_max(idcard, (coalesce(ct, -9223372036854775808), idcard)) FILTER (WHERE idcard IS NOT NULL) AS idcard,
       arg_max(area_code, (coalesce(ct, -9223372036854775808), area_code)) FILTER (WHERE area_code IS NOT NULL) AS area_code,
       arg_max(model_code, (coalesce(ct, -9223372036854775808), model_code)) FILTER (WHERE model_code IS NOT NULL) AS model_code,
       arg_max(model_version, (coalesce(ct, -9223372036854775808), model_version)) FILTER (WHERE model_version IS NOT NULL) AS model_version,
       min(bdp_day) AS first_day, max(bdp_day) AS last_day
FROM c WHERE device_num IS NOT NULL
GROUP BY device_num

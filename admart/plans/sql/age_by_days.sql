-- Elapsed-day age of target-customer id cards.
WITH c AS (SELECT release_session, device_num, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard, bdp_day FROM release_session_log WHERE release_status = '01')
SELECT release_session, device_num, idcard,
       CAST(floor(date_diff('day', TRY_STRPTIME(substr(idcard, 7, 8), '%Y%m%d')::DATE, TRY_CAST(bdp_day AS DATE)) / 365.0) AS INTEGER) AS age, bdp_day
FROM c

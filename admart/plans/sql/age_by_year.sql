-- Calendar-year age of target-customer id cards.
WITH c AS (SELECT release_session, device_num, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard, bdp_day FROM release_session_log WHERE release_status = '01')
SELECT release_session, device_num, idcard,
       CAST(year(TRY_CAST(bdp_day AS DATE)) - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age, bdp_day
FROM c

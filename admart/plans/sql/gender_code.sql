-- Gender code of target-customer id cards.
WITH c AS (SELECT release_session, device_num, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard, bdp_day FROM release_session_log WHERE release_status = '01')
SELECT release_session, device_num, idcard,
       CAST(TRY_CAST(regexp_extract(idcard, '[0-9]{16}([0-9])', 1) AS INTEGER) % 2 AS INTEGER) AS gender, bdp_day
FROM c

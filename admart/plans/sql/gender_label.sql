-- Gender label of target-customer id cards.
WITH c AS (SELECT release_session, device_num, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard, bdp_day FROM release_session_log WHERE release_status = '01')
SELECT release_session, device_num, idcard,
       CASE WHEN substr(idcard, 17, 1) IN ('1', '3', '5', '7', '9') THEN '男'
            WHEN substr(idcard, 17, 1) IN ('0', '2', '4', '6', '8') THEN '女' END AS gender, bdp_day
FROM c

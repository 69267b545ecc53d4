-- Exposures, reach, clicks and click-through per day, ad and creative.
WITH r AS (
    SELECT bdp_day, release_status, device_num, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.matter_id') END END AS matter_id
    FROM release_session_log WHERE release_status IN ('03', '04')
)
SELECT bdp_day, aid, matter_id,
       count(*) FILTER (WHERE release_status = '03') AS exposures,
       count(DISTINCT CASE WHEN release_status = '03' THEN device_num END) AS reach,
       count(*) FILTER (WHERE release_status = '04') AS clicks,
       (count(*) FILTER (WHERE release_status = '04')) / nullif(count(*) FILTER (WHERE release_status = '03'), 0) AS ctr
FROM r GROUP BY ALL

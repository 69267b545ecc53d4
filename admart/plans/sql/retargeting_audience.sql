-- Devices that clicked in the log's last seven days and never registered, with their last click.
WITH w AS (SELECT CAST(CAST(max(bdp_day) AS DATE) - 6 AS VARCHAR) AS first_day FROM release_session_log),
c AS (
    SELECT DISTINCT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
    FROM release_session_log, w
    WHERE release_status = '04' AND device_num <> '' AND bdp_day >= first_day
),
a AS (
    SELECT *, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid
    FROM c
),
o AS (
    SELECT *, count(*) OVER (PARTITION BY device_num) AS clicks,
           row_number() OVER (PARTITION BY device_num ORDER BY ct DESC NULLS LAST, sources NULLS FIRST, channels NULLS FIRST, aid NULLS FIRST) AS k
    FROM a
)
SELECT device_num, clicks, ct AS last_click_ct, sources, channels, aid
FROM o
WHERE k = 1 AND device_num NOT IN (SELECT device_num FROM release_session_log WHERE release_status = '06' AND device_num IS NOT NULL)

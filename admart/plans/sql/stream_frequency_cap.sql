-- Devices that have seen an ad three times or more, and when the third time was.
WITH e AS (
    SELECT DISTINCT device_num, release_session, ct,
           CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid
    FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL AND release_session IS NOT NULL AND ct IS NOT NULL
)
SELECT device_num, aid, count(*) AS exposures, list_sort(list(ct))[3] AS capped_ct
FROM e WHERE aid IS NOT NULL
GROUP BY device_num, aid
HAVING count(*) >= 3

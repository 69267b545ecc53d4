-- Per ad: impressions, reach, average frequency and devices reached three or more times.
WITH r AS (
    SELECT CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid, device_num FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL
),
d AS (SELECT aid, device_num, count(*) AS n FROM r WHERE aid IS NOT NULL GROUP BY ALL)
SELECT aid, CAST(sum(n) AS BIGINT) AS impressions, count(*) AS reach, sum(n) / count(*) AS avg_frequency,
       count(*) FILTER (WHERE n >= 3) AS reach_3plus
FROM d GROUP BY aid

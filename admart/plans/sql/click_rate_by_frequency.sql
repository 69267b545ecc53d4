-- Click rate of the first, second and each further exposure of a device to an ad.
WITH e AS (
    SELECT DISTINCT device_num, release_session, ct,
           CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.aid') END END AS aid
    FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL AND release_session IS NOT NULL AND ct IS NOT NULL
),
n AS (
    SELECT *, row_number() OVER (PARTITION BY device_num, aid ORDER BY ct, release_session) AS exposure_number
    FROM e WHERE aid IS NOT NULL
),
c AS (
    SELECT DISTINCT k.release_session, (SELECT max(x.ct) FROM n x WHERE x.release_session = k.release_session AND x.ct <= k.ct) AS ct
    FROM release_session_log k
    WHERE k.release_status = '04' AND k.release_session IS NOT NULL AND k.ct IS NOT NULL
)
SELECT exposure_number, count(*) AS exposures, count(c.ct) AS clicked, count(c.ct) / count(*) AS click_rate
FROM n LEFT JOIN c ON c.release_session = n.release_session AND c.ct = n.ct
GROUP BY exposure_number

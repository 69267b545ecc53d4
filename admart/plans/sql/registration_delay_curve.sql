-- Share of devices registered by each number of days after their first exposure, of those still watched then.
WITH r AS (SELECT device_num, ct, release_status FROM release_session_log WHERE device_num IS NOT NULL AND ct IS NOT NULL),
e AS (SELECT device_num, min(ct) AS entry FROM r WHERE release_status = '03' GROUP BY device_num),
g AS (
    SELECT e.device_num, e.entry, min(r.ct) AS registered
    FROM e LEFT JOIN r ON r.device_num = e.device_num AND r.release_status = '06' AND r.ct >= e.entry
    GROUP BY ALL
),
d AS (SELECT (coalesce(registered, (SELECT max(ct) FROM r)) - entry) // 86400000 AS delay_days, registered FROM g),
c AS (SELECT delay_days, count(*) AS devices, count(registered) AS registered FROM d GROUP BY delay_days),
k AS (SELECT *, CAST(sum(devices) OVER (ORDER BY delay_days DESC) AS BIGINT) AS at_risk FROM c)
SELECT delay_days, at_risk, registered,
       1 - product(1 - registered / at_risk) OVER (ORDER BY delay_days) AS registered_share
FROM k QUALIFY registered > 0

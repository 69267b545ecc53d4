-- Exposures by the tier that the device's user held on their latest active day before.
WITH scores AS (
    SELECT users, bdp_day, CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score
    FROM user_action_log
    GROUP BY ALL
),
e AS (
    SELECT row_number() OVER () AS rid, bdp_day, sources, device_num, ct FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL AND ct IS NOT NULL
),
u AS (
    SELECT e.rid, arg_max(d.users, d.bound_ct) AS users
    FROM e JOIN user_devices d ON d.device_num = e.device_num AND d.bound_ct <= e.ct
    GROUP BY e.rid
),
t AS (
    SELECT e.rid, arg_max(s.score, s.bdp_day) AS score
    FROM e JOIN u USING (rid) JOIN scores s ON s.users = u.users AND s.bdp_day < e.bdp_day
    GROUP BY e.rid
)
SELECT bdp_day, sources,
       CASE WHEN users IS NULL THEN 'no user' WHEN score IS NULL THEN 'inactive' ELSE CASE WHEN score >= 10000 THEN '钻石' WHEN score >= 3000 THEN '金牌' WHEN score >= 1000 THEN '银牌' ELSE '普通' END END AS ulevel,
       count(*) AS exposures, count(DISTINCT device_num) AS devices
FROM e LEFT JOIN u USING (rid) LEFT JOIN t USING (rid)
GROUP BY ALL

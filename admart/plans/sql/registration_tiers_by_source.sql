-- Registrations credited as in registration_attribution, by the highest tier their user reached from that day on.
WITH scores AS (
    SELECT users, bdp_day, CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score
    FROM user_action_log
    GROUP BY ALL
),
r AS (
    SELECT row_number() OVER () AS rid, bdp_day, device_num, ct FROM release_session_log
    WHERE release_status = '06' AND device_num IS NOT NULL AND ct IS NOT NULL
),
m AS (
    SELECT r.*, e.ct AS touch_ct, e.sources, e.channels,
           row_number() OVER (PARTITION BY r.rid ORDER BY e.ct, e.sources NULLS FIRST, e.channels NULLS FIRST) AS k
    FROM r LEFT JOIN release_session_log e
      ON e.release_status = '03' AND e.device_num = r.device_num AND e.ct BETWEEN r.ct - 604800000 AND r.ct
),
u AS (
    SELECT r.rid, arg_min(d.users, d.bound_ct) AS users
    FROM r JOIN user_devices d ON d.device_num = r.device_num AND d.bound_ct >= r.ct
    GROUP BY r.rid
),
t AS (
    SELECT r.rid, max(s.score) AS score
    FROM r JOIN u USING (rid) JOIN scores s ON s.users = u.users AND s.bdp_day >= r.bdp_day
    GROUP BY r.rid
)
SELECT CASE WHEN touch_ct IS NULL THEN 'none' ELSE sources END AS sources,
       CASE WHEN touch_ct IS NULL THEN 'none' ELSE channels END AS channels,
       CASE WHEN score IS NULL THEN 'none' ELSE CASE WHEN score >= 10000 THEN '钻石' WHEN score >= 3000 THEN '金牌' WHEN score >= 1000 THEN '银牌' ELSE '普通' END END AS ulevel,
       count(*) AS registrations
FROM m LEFT JOIN t USING (rid)
WHERE k = 1
GROUP BY ALL

-- Users per day and loyalty tier.
WITH scores AS (
    SELECT users AS "user", CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score, bdp_day
    FROM user_action_log
    GROUP BY bdp_day, users
), tiers AS (
    SELECT "user", CASE WHEN score >= 10000 THEN '钻石' WHEN score >= 3000 THEN '金牌' WHEN score >= 1000 THEN '银牌' ELSE '普通' END AS ulevel, score, bdp_day FROM scores
)
SELECT bdp_day, ulevel, count(*) AS users FROM tiers GROUP BY ALL

-- Daily loyalty tier per user from the day's activity score.
WITH s AS (
    SELECT users, bdp_day,
           sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS score
    FROM user_action_log
    GROUP BY bdp_day, users
)
SELECT users AS "user",
       CASE WHEN score >= 10000 THEN '钻石' WHEN score >= 3000 THEN '金牌' WHEN score >= 1000 THEN '银牌' ELSE '普通' END AS ulevel,
       bdp_day
FROM s

-- Per user, periods of consecutive active days with the same tier.
WITH scores AS (
    SELECT users AS "user", CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score, bdp_day
    FROM user_action_log
    GROUP BY bdp_day, users
), tiers AS (
    SELECT "user", CASE WHEN score >= 10000 THEN '钻石' WHEN score >= 3000 THEN '金牌' WHEN score >= 1000 THEN '银牌' ELSE '普通' END AS ulevel, score, bdp_day FROM scores
),
m AS (
    SELECT "user", ulevel, bdp_day,
           lag(ulevel) OVER (PARTITION BY "user" ORDER BY bdp_day) AS prev_level
    FROM tiers WHERE "user" IS NOT NULL
),
s AS (SELECT "user", ulevel, bdp_day FROM m WHERE prev_level IS DISTINCT FROM ulevel),
n AS (SELECT *, lead(bdp_day) OVER (PARTITION BY "user" ORDER BY bdp_day) AS next_start FROM s)
SELECT "user", ulevel, bdp_day AS valid_from,
       strftime(CAST(next_start AS DATE) - 1, '%Y-%m-%d') AS valid_to,
       next_start IS NULL AS is_current
FROM n

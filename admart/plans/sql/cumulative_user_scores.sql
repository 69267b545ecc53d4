-- Running total of daily scores per user and the tier it earns.
WITH scores AS (
    SELECT users AS "user", CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score, bdp_day
    FROM user_action_log
    GROUP BY bdp_day, users
),
c AS (
    SELECT "user", bdp_day, score AS day_score,
           CAST(sum(score) OVER (PARTITION BY "user" ORDER BY bdp_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_score
    FROM scores WHERE "user" IS NOT NULL
)
SELECT "user", bdp_day, day_score, cum_score, CASE WHEN cum_score >= 10000 THEN '钻石' WHEN cum_score >= 3000 THEN '金牌' WHEN cum_score >= 1000 THEN '银牌' ELSE '普通' END AS cum_level FROM c

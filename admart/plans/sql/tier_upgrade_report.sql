-- Users' tier and score against their previous active day.
WITH scores AS (
    SELECT users, bdp_day, CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score
    FROM user_action_log
    GROUP BY ALL
),
m AS (
    SELECT *, lag(bdp_day) OVER w AS previous_day, lag(score) OVER w AS previous_score
    FROM scores WHERE users IS NOT NULL
    WINDOW w AS (PARTITION BY users ORDER BY bdp_day)
)
SELECT bdp_day, users AS "user", previous_day,
       CASE WHEN previous_score >= 10000 THEN '钻石' WHEN previous_score >= 3000 THEN '金牌' WHEN previous_score >= 1000 THEN '银牌' ELSE '普通' END AS from_level,
       CASE WHEN score >= 10000 THEN '钻石' WHEN score >= 3000 THEN '金牌' WHEN score >= 1000 THEN '银牌' ELSE '普通' END AS to_level,
       CASE sign(((score >= 1000)::INT + (score >= 3000)::INT + (score >= 10000)::INT) - ((previous_score >= 1000)::INT + (previous_score >= 3000)::INT + (previous_score >= 10000)::INT)) WHEN 1 THEN 'rose' WHEN -1 THEN 'fell' ELSE 'stayed' END AS movement,
       score - previous_score AS score_change
FROM m WHERE previous_day IS NOT NULL

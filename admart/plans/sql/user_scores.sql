-- Daily weighted activity score per user.
SELECT users AS "user",
       CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score,
       bdp_day
FROM user_action_log
GROUP BY bdp_day, users

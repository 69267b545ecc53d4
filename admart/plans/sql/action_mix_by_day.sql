-- Per day and action code: rows, distinct users and share of the day's rows.
WITH a AS (
    SELECT bdp_day, action, count(*) AS actions, count(DISTINCT users) AS users
    FROM user_action_log GROUP BY bdp_day, action
)
SELECT bdp_day, action, actions, users, actions / sum(actions) OVER (PARTITION BY bdp_day) AS share FROM a

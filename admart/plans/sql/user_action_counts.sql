-- Rows per day, user and action code.
SELECT users, action, count(*) AS action_count, bdp_day
FROM user_action_log
GROUP BY bdp_day, users, action

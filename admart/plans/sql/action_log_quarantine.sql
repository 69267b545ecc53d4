-- Action rows with a malformed user id or action code.
SELECT users, action, action_target, ct, bdp_day,
       CASE WHEN NOT coalesce(regexp_full_match(users, '[0-9]+'), false) THEN 'users' ELSE 'action' END AS reason
FROM user_action_log
WHERE NOT coalesce(regexp_full_match(users, '[0-9]+'), false) OR NOT coalesce(regexp_full_match(action, '[0-9]{2}'), false)

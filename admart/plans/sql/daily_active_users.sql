-- Per day: action rows, active users and users with a scoring action.
SELECT bdp_day, count(*) AS actions, count(DISTINCT users) AS active_users,
       count(DISTINCT CASE WHEN action IN ('01','02','03','04','05') THEN users END) AS scoring_users
FROM user_action_log GROUP BY ALL

-- Rows of the first seven days of the log.
WITH b AS (SELECT min(bdp_day) AS first_day FROM release_session_log)
SELECT l.* FROM release_session_log l, b
WHERE l.bdp_day >= b.first_day AND l.bdp_day < strftime(CAST(b.first_day AS DATE) + INTERVAL 7 DAY, '%Y-%m-%d')

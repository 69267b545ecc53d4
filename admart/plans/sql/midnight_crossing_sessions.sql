-- Sessions over several days with exposures on days lacking a customer row.
WITH d AS (
    SELECT release_session, bdp_day,
           count(*) FILTER (WHERE release_status = '03') AS e,
           bool_or(release_status = '01') AS has_c
    FROM release_session_log
    WHERE release_session IS NOT NULL
    GROUP BY release_session, bdp_day
)
SELECT release_session, count(*) AS days, min(bdp_day) AS first_day, max(bdp_day) AS last_day,
       CAST(sum(CASE WHEN coalesce(has_c, false) THEN 0 ELSE e END) AS BIGINT) AS orphan_exposures
FROM d
GROUP BY release_session
HAVING count(*) > 1

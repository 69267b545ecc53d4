-- Per session: time span, rows, stages reached, first and last day.
SELECT release_session, min(ct) AS first_ct, max(ct) AS last_ct, max(ct) - min(ct) AS duration_ms,
       count(*) AS row_count,
       count(DISTINCT CASE WHEN release_status IN ('00','01','02','03','04','05','06') THEN release_status END) AS stages,
       max(CASE WHEN release_status IN ('00','01','02','03','04','05','06') THEN release_status END) AS top_stage,
       min(bdp_day) AS first_day, max(bdp_day) AS last_day
FROM release_session_log
WHERE release_session IS NOT NULL
GROUP BY release_session

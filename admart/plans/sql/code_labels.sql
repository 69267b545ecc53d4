-- Rows per stage code with the stage's name and description.
SELECT l.release_status, s.stage_name, s.stage_desc, l.row_count
FROM (SELECT release_status, count(*) AS row_count FROM release_session_log GROUP BY release_status) l
LEFT JOIN release_stages s ON l.release_status = s.release_status

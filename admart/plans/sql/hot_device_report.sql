-- Per day, devices producing at least one percent of the day's rows.
WITH t AS (SELECT bdp_day, count(*) AS day_rows FROM release_session_log GROUP BY ALL),
d AS (SELECT bdp_day, device_num, count(*) AS row_count FROM release_session_log WHERE device_num IS NOT NULL GROUP BY ALL)
SELECT d.bdp_day, d.device_num, d.row_count, d.row_count / t.day_rows AS share
FROM d JOIN t USING (bdp_day)
WHERE 100 * d.row_count >= t.day_rows

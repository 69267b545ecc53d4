-- Rows per partition day and lag from the UTC day of ct.
SELECT bdp_day, CAST(date_diff('day', CAST(epoch_ms(ct) AS DATE), CAST(bdp_day AS DATE)) AS INTEGER) AS lag_days, count(*) AS row_count
FROM release_session_log
GROUP BY ALL

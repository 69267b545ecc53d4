-- Per batch day: rows, rows already in the log, distinct new rows, load-time span.
WITH b AS (
    SELECT *, EXISTS (SELECT 1 FROM release_session_log l WHERE l.release_session IS NOT DISTINCT FROM b.release_session AND l.release_status IS NOT DISTINCT FROM b.release_status AND l.device_num IS NOT DISTINCT FROM b.device_num AND l.device_type IS NOT DISTINCT FROM b.device_type AND l.sources IS NOT DISTINCT FROM b.sources AND l.channels IS NOT DISTINCT FROM b.channels AND l.exts IS NOT DISTINCT FROM b.exts AND l.ct IS NOT DISTINCT FROM b.ct AND l.bdp_day IS NOT DISTINCT FROM b.bdp_day) AS present FROM release_session_late b
),
t AS (
    SELECT bdp_day, count(*) AS batch_rows, count(*) FILTER (WHERE present) AS present_rows,
           min(load_ts) AS first_load, max(load_ts) AS last_load
    FROM b GROUP BY ALL
),
n AS (SELECT bdp_day, count(*) AS new_distinct FROM (SELECT DISTINCT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day FROM b WHERE NOT present) GROUP BY ALL)
SELECT t.bdp_day, t.batch_rows, t.present_rows, coalesce(n.new_distinct, 0) AS new_distinct, t.first_load, t.last_load
FROM t LEFT JOIN n USING (bdp_day)

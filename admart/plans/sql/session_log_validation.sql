-- Per day, rows failing each basic check of the session log.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day) AS occurrence FROM release_session_log
),
t AS (SELECT bdp_day, count(*) AS day_rows FROM release_session_log GROUP BY ALL),
c AS (
    SELECT bdp_day, 'session_missing' AS check_name, count(*) FILTER (WHERE release_session IS NULL) AS failing FROM r GROUP BY ALL
    UNION ALL SELECT bdp_day, 'status_unknown', count(*) FILTER (WHERE NOT coalesce(release_status IN ('00','01','02','03','04','05','06'), false)) FROM r GROUP BY ALL
    UNION ALL SELECT bdp_day, 'device_missing', count(*) FILTER (WHERE device_num IS NULL OR device_num = '') FROM r GROUP BY ALL
    UNION ALL SELECT bdp_day, 'ct_missing', count(*) FILTER (WHERE ct IS NULL) FROM r GROUP BY ALL
    UNION ALL SELECT bdp_day, 'payload_unreadable', count(*) FILTER (WHERE exts IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(exts) THEN json_type(exts) = 'OBJECT' END, false)) FROM r GROUP BY ALL
    UNION ALL SELECT bdp_day, 'late', count(*) FILTER (WHERE CAST(epoch_ms(ct) AS DATE) < CAST(bdp_day AS DATE)) FROM r GROUP BY ALL
    UNION ALL SELECT bdp_day, 'repeat', count(*) FILTER (WHERE occurrence > 1) FROM r GROUP BY ALL
)
SELECT c.bdp_day, c.check_name, c.failing, t.day_rows FROM c JOIN t USING (bdp_day) WHERE c.failing > 0

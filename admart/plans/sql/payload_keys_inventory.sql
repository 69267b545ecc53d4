-- Rows per day, stage and top-level payload key.
WITH k AS (
    SELECT bdp_day, release_status, unnest(list_distinct(json_keys(exts))) AS json_key
    FROM release_session_log WHERE coalesce(CASE WHEN json_valid(exts) THEN json_type(exts) = 'OBJECT' END, false)
)
SELECT bdp_day, release_status, json_key, count(*) AS row_count FROM k GROUP BY ALL

-- Channel figures before and after the late batch's new rows are merged, where they differ.
WITH base AS (
    SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day FROM release_session_log
),
added AS (
    SELECT DISTINCT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day FROM release_session_late
    EXCEPT SELECT * FROM base
),
logs AS (
    SELECT 'before' AS version, * FROM base
    UNION ALL SELECT 'after', * FROM base
    UNION ALL SELECT 'after', * FROM added
),
f AS (
    SELECT version, bdp_day, sources, channels, device_type,
           count(DISTINCT device_num) FILTER (WHERE release_status = '01') AS users,
           count(DISTINCT device_num) FILTER (WHERE release_status = '03') AS exposed,
           count(*) FILTER (WHERE release_status = '03') AS shown
    FROM logs GROUP BY ALL
),
g AS (
    SELECT *, CASE WHEN shown > 0 AND sources IS NOT NULL AND channels IS NOT NULL AND device_type IS NOT NULL
                   THEN ((2000 * exposed + users) // (2 * nullif(users, 0)))::DOUBLE / 1000 END AS rate
    FROM f
)
SELECT a.bdp_day, a.sources, a.channels, a.device_type, coalesce(b.users, 0) AS users_before, a.users AS users_after,
       coalesce(b.exposed, 0) AS exposed_before, a.exposed AS exposed_after, b.rate AS rate_before, a.rate AS rate_after
FROM g a
LEFT JOIN g b
  ON b.version = 'before' AND b.bdp_day = a.bdp_day AND b.sources IS NOT DISTINCT FROM a.sources
 AND b.channels IS NOT DISTINCT FROM a.channels AND b.device_type IS NOT DISTINCT FROM a.device_type
WHERE a.version = 'after'
  AND (a.users <> coalesce(b.users, 0) OR a.exposed <> coalesce(b.exposed, 0) OR a.rate IS DISTINCT FROM b.rate)

-- Target sessions per day and channel key and how many reached later stages.
WITH f AS (
    SELECT bdp_day, sources, channels, device_type, release_session,
           bool_or(release_status = '01') AS t, bool_or(release_status = '03') AS e, bool_or(release_status = '04') AS c,
           bool_or(release_status = '05') AS a, bool_or(release_status = '06') AS r
    FROM release_session_log
    WHERE release_session IS NOT NULL
    GROUP BY ALL
),
g AS (
    SELECT bdp_day, sources, channels, device_type, count(*) AS targets,
           count(*) FILTER (WHERE e) AS exposed, count(*) FILTER (WHERE c) AS clicked,
           count(*) FILTER (WHERE a) AS arrived, count(*) FILTER (WHERE r) AS registered
    FROM f WHERE t
    GROUP BY ALL
)
SELECT *, exposed / nullif(targets, 0) AS exposure_ratio, clicked / nullif(exposed, 0) AS click_ratio,
       arrived / nullif(clicked, 0) AS arrival_ratio, registered / nullif(arrived, 0) AS registration_ratio
FROM g

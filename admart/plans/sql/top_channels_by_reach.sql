-- Per day, the five channel keys with the most distinct exposed devices.
WITH r AS (
    SELECT bdp_day, sources, channels, device_type, count(DISTINCT device_num) AS exposure_count
    FROM release_session_log WHERE release_status = '03' GROUP BY ALL
),
k AS (
    SELECT *, row_number() OVER (PARTITION BY bdp_day ORDER BY exposure_count DESC, sources ASC NULLS FIRST,
                                 channels ASC NULLS FIRST, device_type ASC NULLS FIRST) AS rank
    FROM r
)
SELECT bdp_day, CAST(rank AS INTEGER) AS rank, sources, channels, device_type, exposure_count FROM k WHERE rank <= 5

-- Target-customer rows per day whose age band by calendar year differs from the band by elapsed days.
WITH c AS (
    SELECT bdp_day, CASE WHEN json_valid(exts) THEN CASE WHEN json_type(exts) = 'OBJECT' THEN json_extract_string(exts, '$.idcard') END END AS idcard
    FROM release_session_log WHERE release_status = '01'
),
a AS (
    SELECT bdp_day,
           CAST(year(TRY_CAST(bdp_day AS DATE)) - TRY_CAST(regexp_extract(idcard, '[0-9]{6}([0-9]{4})', 1) AS INTEGER) AS INTEGER) AS age_y,
           CAST(floor(date_diff('day', TRY_STRPTIME(substr(idcard, 7, 8), '%Y%m%d')::DATE, TRY_CAST(bdp_day AS DATE)) / 365.0) AS INTEGER) AS age_d
    FROM c
),
b AS (
    SELECT bdp_day,
           CASE WHEN age_y BETWEEN 1 AND 17 THEN '1' WHEN age_y BETWEEN 18 AND 25 THEN '2' WHEN age_y BETWEEN 26 AND 35 THEN '3'
                WHEN age_y BETWEEN 36 AND 45 THEN '4' WHEN age_y BETWEEN 46 AND 100 THEN '5' ELSE '' END AS band_by_year,
           CASE WHEN age_d BETWEEN 1 AND 17 THEN '1' WHEN age_d BETWEEN 18 AND 25 THEN '2' WHEN age_d BETWEEN 26 AND 35 THEN '3'
                WHEN age_d BETWEEN 36 AND 45 THEN '4' WHEN age_d BETWEEN 46 AND 100 THEN '5' ELSE '' END AS band_by_days
    FROM a
),
p AS (
    SELECT bdp_day, band_by_year, band_by_days, count(*) AS row_count FROM b GROUP BY ALL
)
SELECT bdp_day, band_by_year, band_by_days, row_count,
       CAST(sum(row_count) OVER (PARTITION BY bdp_day) AS BIGINT) AS day_rows
FROM p
QUALIFY band_by_year <> band_by_days

-- Typed action rows of landing lines with exactly four fields.
WITH s AS (
    SELECT file_name, line_no, string_split(line, chr(1)) AS f,
           nullif(regexp_extract(file_name, 'bdp_day=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS bdp_day
    FROM action_log_lines
)
SELECT file_name, line_no,
       nullif(f[1], '\N') AS users, nullif(f[2], '\N') AS action, nullif(f[3], '\N') AS action_target, nullif(f[4], '\N') AS ct,
       bdp_day
FROM s WHERE len(f) = 4

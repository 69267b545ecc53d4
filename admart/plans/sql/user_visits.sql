-- Visits: runs of a user's actions in which each comes at most 30 minutes after the one before.
WITH a AS (
    SELECT users, action,
           CASE WHEN regexp_full_match(ct, '[0-9]{13}') THEN CAST(ct AS BIGINT)
                WHEN regexp_full_match(ct, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch_ms(TRY_CAST(ct AS TIMESTAMP)) END AS t
    FROM user_action_log
    WHERE users IS NOT NULL
),
s AS (
    SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY users ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS starts
    FROM a WHERE t IS NOT NULL
),
v AS (SELECT *, sum(starts) OVER (PARTITION BY users ORDER BY t) AS visit FROM s)
SELECT users AS "user", make_timestamp_ms(min(t)) AS visit_start, make_timestamp_ms(max(t)) AS visit_end, count(*) AS actions,
       CAST(sum(CASE action WHEN '01' THEN 1 WHEN '02' THEN 2 WHEN '03' THEN 2 WHEN '04' THEN 3 WHEN '05' THEN 5 ELSE 0 END) AS BIGINT) AS score
FROM v GROUP BY users, visit

-- Each distinct click with its session's latest exposure up to it (ties: smallest source, then channel, nulls first).
WITH clicks AS (
    SELECT DISTINCT release_session, ct AS click_ct FROM release_session_log
    WHERE release_status = '04' AND release_session IS NOT NULL AND ct IS NOT NULL
),
m AS (
    SELECT c.*, e.ct AS exposure_ct, e.sources, e.channels,
           row_number() OVER (PARTITION BY c.release_session, c.click_ct
                              ORDER BY e.ct DESC NULLS LAST, e.sources NULLS FIRST, e.channels NULLS FIRST) AS k
    FROM clicks c
    LEFT JOIN release_session_log e
      ON e.release_status = '03' AND e.release_session = c.release_session AND e.ct <= c.click_ct
)
SELECT release_session, click_ct, exposure_ct, click_ct - exposure_ct AS delay_ms, sources, channels
FROM m WHERE k = 1

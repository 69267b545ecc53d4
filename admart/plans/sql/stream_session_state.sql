-- Per session: sorted distinct known stages, rows and latest event time.
SELECT release_session,
       coalesce(list_sort(list_distinct(list(release_status) FILTER (WHERE release_status IN ('00','01','02','03','04','05','06')))), []::VARCHAR[]) AS stages,
       count(*) AS row_count,
       max(ct) AS last_ct
FROM release_session_log
WHERE release_session IS NOT NULL
GROUP BY release_session

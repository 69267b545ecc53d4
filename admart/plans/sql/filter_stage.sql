-- Click rows.
SELECT * FROM release_session_log WHERE release_status = '04'

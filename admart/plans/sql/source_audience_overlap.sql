-- Devices that two traffic sources both showed an ad to.
WITH d AS (
    SELECT DISTINCT device_num, sources FROM release_session_log
    WHERE release_status = '03' AND device_num IS NOT NULL AND sources IS NOT NULL
),
r AS (SELECT sources, count(*) AS reach FROM d GROUP BY sources),
p AS (
    SELECT a.sources AS source_a, b.sources AS source_b, count(*) AS shared_devices
    FROM d a JOIN d b ON a.device_num = b.device_num AND a.sources < b.sources
    GROUP BY ALL
)
SELECT source_a, source_b, ra.reach AS reach_a, rb.reach AS reach_b, shared_devices,
       shared_devices / ra.reach AS share_a, shared_devices / rb.reach AS share_b
FROM p JOIN r ra ON ra.sources = source_a JOIN r rb ON rb.sources = source_b

-- Reporting sensors against configured ones.
WITH traffic AS (
    SELECT sector, sensor_id, count(*) AS sent,
           count(*) FILTER (settings IS NULL AND slots IS NULL) AS bare
    FROM configured_packets
    GROUP BY ALL
), nodes AS (
    SELECT DISTINCT sector, sensor_id, is_live
    FROM stream_config_upsert
    WHERE is_live AND item != 'status'
)
SELECT sector, sensor_id, coalesce(sent, 0) AS n_packets, coalesce(bare, 0) AS n_unconfigured,
       CASE WHEN sent IS NULL THEN 'unused' WHEN is_live THEN 'configured'
            ELSE 'unconfigured' END AS coverage
FROM traffic
FULL JOIN nodes USING (sector, sensor_id)

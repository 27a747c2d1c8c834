-- The outputs that each sound packet reaches.
SELECT packet_id, sector, sensor_id, status,
       is_signal AND mode IN ('3', '2') AS to_store,
       is_signal AND (mode = '3' OR (mode = '2' AND sector IN ('gas', 'water'))) AS to_alarm,
       mode = '3' AS to_processed
FROM (
    SELECT *, coalesce(status, '3') AS mode,
           sector != 'bridge' OR data_type IS NOT DISTINCT FROM 'PV' AS is_signal
    FROM configured_packets
)

-- Each sensor's newest plausible reading.
SELECT sector, sensor_id, packet_id, pos, location_id, time_ms, vals,
       count(*) OVER sensor AS n_readings
FROM sound_samples
WHERE data_type = 'PV' AND time_ms - polled_ms <= 600000
WINDOW sensor AS (PARTITION BY sector, sensor_id)
QUALIFY row_number() OVER (
    sensor ORDER BY time_ms DESC, polled_ms DESC, packet_id DESC, pos DESC) = 1

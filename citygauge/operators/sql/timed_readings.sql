-- One reading per sensor id and sample time: the last to arrive.
SELECT sensor_id, time_ms, v
FROM sound_samples
WHERE data_type = 'PV'
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, time_ms ORDER BY polled_ms DESC, packet_id DESC, pos DESC) = 1

-- The newest reading of the last hour at every ten-minute point.
SELECT sensor_id, grid_ms, v, grid_ms - time_ms AS age_ms
FROM (
    SELECT *, unnest(range((time_ms + 599999) // 600000 * 600000, time_ms + 3600000, 600000))
               AS grid_ms
    FROM sound_samples
    WHERE sector IN ('gas', 'heat', 'drain') AND data_type = 'PV'
)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, grid_ms
    ORDER BY time_ms DESC, polled_ms DESC, packet_id DESC, pos DESC) = 1

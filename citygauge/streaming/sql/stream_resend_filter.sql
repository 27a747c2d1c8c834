-- Packets without a copy in the ten minutes before them.
SELECT packet_id, sensor_id, topic, polled_ms, rtime, len(entries)::INT AS n_samples
FROM sound_packets
WINDOW copies AS (
    PARTITION BY sensor_id, topic, location_id, terminal_id, sensor_no, rtime, sensor_type,
                 data_type, monitoring, entries
    ORDER BY polled_ms, packet_id)
QUALIFY (polled_ms - lag(polled_ms) OVER copies <= 600000) IS NOT TRUE

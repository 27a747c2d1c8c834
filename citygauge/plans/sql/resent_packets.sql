-- Packets that repeat an earlier one.
SELECT packet_id, sensor_id, first(packet_id) OVER copies AS first_packet_id,
       row_number() OVER copies AS copy_no, polled_ms - first(polled_ms) OVER copies AS lag_ms
FROM sound_packets
WINDOW copies AS (
    PARTITION BY sensor_id, topic, location_id, terminal_id, sensor_no, rtime, sensor_type,
                 data_type, monitoring, entries
    ORDER BY polled_ms, packet_id)
QUALIFY copy_no > 1

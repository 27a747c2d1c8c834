-- The changes behind each sound packet's configuration.
SELECT packet_id, sector, sensor_id, settings_change_id, slots_change_id, status_change_id, status
FROM configured_packets

-- Bridge packets that don't hold one second of samples.
SELECT packet_id, location_id, bridge_id, monitoring_code, equipment_name,
       len(entries)::INT AS actual_number, 1000 // frequency_ms AS theory_number,
       actual_number != theory_number AS count_differs,
       1 // nullif(actual_number, 0) != frequency_ms // 1000 AS coarse_differs,
       strftime(epoch_ms(rtime), '%Y-%m-%d %H:%M:%S:%g') AS at_text
FROM sound_packets
JOIN quality_config_load USING (location_id)
WHERE sector = 'bridge' AND (count_differs OR coarse_differs)

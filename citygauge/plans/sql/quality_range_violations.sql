-- Bridge samples outside their instrument's range.
SELECT packet_id, pos, location_id, bridge_id, monitoring_code, equipment_name, v,
       min_range, max_range, strftime(epoch_ms(time_ms), '%Y-%m-%d %H:%M:%S:%g') AS at_text,
       (count(*) OVER (PARTITION BY packet_id))::INT AS n_in_packet
FROM sound_samples
JOIN quality_config_load USING (location_id)
WHERE sector = 'bridge' AND (v < min_range OR v > max_range)

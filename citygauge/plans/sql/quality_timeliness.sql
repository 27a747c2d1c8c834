-- Bridge samples received too late or too early.
SELECT packet_id, pos, location_id, bridge_id, monitoring_code, equipment_name,
       strftime(epoch_ms(time_ms), '%Y-%m-%d %H:%M:%S:%g') AS send_time,
       strftime(epoch_ms(rtime), '%Y-%m-%d %H:%M:%S:%g') AS received_time,
       rtime - time_ms AS delay_ms, vals
FROM sound_samples
JOIN quality_config_load USING (location_id)
WHERE sector = 'bridge' AND min_range IS NOT NULL AND delay_ms NOT BETWEEN -5000 AND 10000

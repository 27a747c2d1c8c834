-- Breaks between a bridge location's consecutive packets.
WITH chained AS (
    SELECT *, entries[1].time_ms AS first_ms,
           lag(entries[-1].time_ms) OVER (PARTITION BY location_id ORDER BY polled_ms, packet_id)
               AS previous_ms
    FROM sound_packets
    JOIN quality_config_load USING (location_id)
    WHERE sector = 'bridge' AND min_range IS NOT NULL
)
SELECT packet_id, location_id, bridge_id, monitoring_code, equipment_name,
       strftime(epoch_ms(previous_ms), '%Y-%m-%d %H:%M:%S:%g') AS prev_time,
       strftime(epoch_ms(first_ms), '%Y-%m-%d %H:%M:%S:%g') AS next_time,
       (first_ms - previous_ms) // 1000 AS gap_seconds
FROM chained
WHERE first_ms - previous_ms > frequency_ms

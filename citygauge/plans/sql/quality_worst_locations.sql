-- Each bridge's three locations with the most flawed packets.
WITH flawed AS (
    SELECT packet_id FROM quality_completeness
    UNION SELECT packet_id FROM quality_range_violations
    UNION SELECT packet_id FROM quality_timeliness
    UNION SELECT packet_id FROM quality_interruptions
), locations AS (
    SELECT bridge_id, location_id, equipment_name,
           count(flawed.packet_id) AS n_flawed, count(*) AS n_packets
    FROM sound_packets
    JOIN quality_config_load USING (location_id)
    LEFT JOIN flawed USING (packet_id)
    WHERE sector = 'bridge' AND bridge_id IS NOT NULL
    GROUP BY ALL
)
SELECT bridge_id, (row_number() OVER worst_first)::INT AS rank_no, * EXCLUDE (bridge_id)
FROM locations
WHERE n_flawed > 0
WINDOW worst_first AS (PARTITION BY bridge_id ORDER BY n_flawed DESC, n_packets, location_id)
QUALIFY rank_no <= 3

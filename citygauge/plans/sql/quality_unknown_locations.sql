-- Bridge locations without a usable rule.
SELECT location_id,
       CASE WHEN location_id IS NULL THEN 'no_location' WHEN qdoc_id IS NULL THEN 'no_rule'
            WHEN min_range IS NULL THEN 'no_range' ELSE 'no_frequency' END AS reason,
       count(*) AS n_packets, count(DISTINCT sensor_id) AS n_sensors,
       min(polled_ms) AS first_ms, max(polled_ms) AS last_ms
FROM sound_packets
LEFT JOIN quality_config_load USING (location_id)
WHERE sector = 'bridge' AND (min_range IS NULL OR frequency_ms IS NULL)
GROUP BY ALL

-- Sensors that are switched on but have sent nothing for a day.
WITH last_packets AS (
    SELECT sector, sensor_id, packet_id AS last_packet_id, polled_ms AS last_polled_ms, location_id
    FROM sound_packets
    QUALIFY row_number() OVER (
        PARTITION BY sector, sensor_id ORDER BY polled_ms DESC, packet_id DESC) = 1
), statuses AS (
    SELECT sector, sensor_id, last(content ORDER BY changed_ms, change_id) AS status
    FROM item_changes
    WHERE item = 'status' AND changed_ms <= (SELECT max(polled_ms) FROM packets)
    GROUP BY ALL
)
SELECT *, (SELECT max(polled_ms) FROM packets) - last_polled_ms AS silent_ms
FROM last_packets
LEFT JOIN statuses USING (sector, sensor_id)
WHERE (SELECT max(polled_ms) FROM packets) - last_polled_ms > 86400000
  AND coalesce(status, '3') IN ('3', '2')

-- The time-of-day slot of each sample.
WITH placed AS (
    SELECT s.*, p.slots, s.time_ms - s.polled_ms // 86400000 * 86400000 AS d,
           if(s.sector = 'legacy', 'startTime', 'staTime') AS start_key,
           s.sector = 'legacy' AND (p.settings -> 'dynamic')::VARCHAR = 'true' AS is_dynamic,
           len(p.slots) > 0 AND (s.sector != 'legacy' OR json_type(p.slots[1], 'alarmFirstLevelUp')
               IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS has_slots
    FROM sound_samples AS s
    JOIN configured_packets AS p USING (packet_id)
    WHERE s.sector IN ('water', 'heat', 'drain', 'legacy')
), numbered AS (
    SELECT *, CASE WHEN has_slots AND is_dynamic THEN 0 WHEN has_slots THEN list_position([
               TRY_CAST(json_extract(slot, start_key)::VARCHAR AS BIGINT) < d
               AND d < TRY_CAST(json_extract(slot, 'endTime')::VARCHAR AS BIGINT)
               FOR slot IN slots], true) - 1 END AS slot_no
    FROM placed
)
SELECT packet_id, pos, sector, sensor_id, time_ms, slot_no,
       CASE WHEN has_slots IS NOT TRUE THEN 'no_slots'
            WHEN slot_no IS NULL THEN 'no_match'
            WHEN bool_or(slot_no IS NULL) OVER (PARTITION BY packet_id ORDER BY pos) THEN 'stopped'
            ELSE 'matched' END AS outcome
FROM numbered

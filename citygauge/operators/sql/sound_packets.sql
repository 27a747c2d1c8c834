-- The packets that can be processed, with their sector.
SELECT *
FROM packets
JOIN topic_routes USING (topic)
WHERE sensor_id IS NOT NULL
  AND rtime BETWEEN 0 AND 9999999999999
  AND len(entries) > 0
  AND len(entries) = len([
      e FOR e IN entries
      IF e.time_ms BETWEEN 0 AND 9999999999999
         AND e.alarm_level IS NOT NULL
         AND len(e.vals) > 0
         AND len(e.vals) = len([v FOR v IN e.vals IF isfinite(v)])
  ])

-- Each terminal's sessions.
WITH marked AS (
    SELECT terminal_id, sensor_id, polled_ms, len(entries) AS size,
           polled_ms - lag(polled_ms) OVER (PARTITION BY terminal_id ORDER BY polled_ms) AS pause_ms
    FROM sound_packets
    WHERE terminal_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 600000) OVER (PARTITION BY terminal_id ORDER BY polled_ms)
               AS session_no
    FROM marked
)
SELECT terminal_id, min(polled_ms) AS first_ms, max(polled_ms) AS last_ms, count(*) AS n_packets,
       sum(size)::BIGINT AS n_samples, count(DISTINCT sensor_id) AS n_sensors
FROM numbered
GROUP BY terminal_id, session_no

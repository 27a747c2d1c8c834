-- Each sensor id's stays at one location.
WITH marked AS (
    SELECT sensor_id, location_id, polled_ms, row_number() OVER arrival AS place,
           location_id IS DISTINCT FROM lag(location_id) OVER arrival AS moved
    FROM sound_packets
    WHERE location_id IS NOT NULL
    WINDOW arrival AS (PARTITION BY sensor_id ORDER BY polled_ms, packet_id)
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY sensor_id ORDER BY place) AS stay_no
    FROM marked
)
SELECT sensor_id, stay_no, location_id, min(polled_ms) AS from_ms, max(polled_ms) AS last_seen_ms,
       lead(min(polled_ms)) OVER (PARTITION BY sensor_id ORDER BY stay_no) AS to_ms,
       count(*) AS n_packets
FROM numbered
GROUP BY sensor_id, stay_no, location_id

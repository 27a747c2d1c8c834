-- Runs of twenty or more equal readings.
WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY sensor_id ORDER BY time_ms DESC)
               - row_number() OVER (PARTITION BY sensor_id, v ORDER BY time_ms DESC) AS others_after
    FROM timed_readings
)
SELECT sensor_id, min(time_ms) AS first_ms, max(time_ms) AS last_ms, count(*) AS n_readings, v,
       others_after = 0 AS ongoing
FROM islands
GROUP BY sensor_id, v, others_after
HAVING count(*) >= 20

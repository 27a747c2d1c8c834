-- Late, repeated and contradictory readings per sensor id.
WITH judged AS (
    SELECT sensor_id, time_ms,
           max(time_ms) OVER (PARTITION BY sensor_id ORDER BY polled_ms, packet_id, pos) - time_ms
               AS lateness_ms,
           v > min(v) OVER (PARTITION BY sensor_id, time_ms) AS contradicts
    FROM sound_samples
    WHERE data_type = 'PV'
)
SELECT sensor_id, count(*) AS n_readings, count(*) FILTER (lateness_ms > 0) AS n_late,
       max(lateness_ms) AS max_lateness_ms, count(*) - count(DISTINCT time_ms) AS n_repeats,
       count(DISTINCT time_ms) FILTER (contradicts) AS n_conflicts
FROM judged
GROUP BY ALL

-- The part of each day that a bridge location's readings cover.
WITH times AS (
    SELECT DISTINCT location_id, frequency_ms, epoch_ms(time_ms)::DATE AS sample_day, time_ms
    FROM sound_samples
    JOIN quality_config_load USING (location_id)
    WHERE sector = 'bridge' AND data_type = 'PV' AND frequency_ms IS NOT NULL
), steps AS (
    SELECT *, lead(time_ms) OVER (PARTITION BY location_id, sample_day ORDER BY time_ms) - time_ms
               AS step_ms
    FROM times
)
SELECT location_id, sample_day,
       sum(least(frequency_ms, step_ms, 86400000 - time_ms % 86400000))::BIGINT AS covered_ms,
       1 + count(*) FILTER (step_ms > frequency_ms) AS n_stretches,
       greatest(0, max(step_ms - frequency_ms)) AS longest_gap_ms
FROM steps
GROUP BY ALL

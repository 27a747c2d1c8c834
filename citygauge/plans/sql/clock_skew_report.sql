-- Samples per sensor whose clock the store would refuse.
SELECT sector, sensor_id, count(*) AS n_samples,
       count(*) FILTER (sector != 'gas' AND skew_ms > if(is_tolerant, 600000, 0)) AS n_ahead,
       count(*) FILTER (is_tolerant AND skew_ms < -600000) AS n_behind,
       min(skew_ms) AS min_skew_ms, max(skew_ms) AS max_skew_ms
FROM (
    SELECT *, time_ms - polled_ms AS skew_ms, sector IN ('bridge', 'water', 'legacy') AS is_tolerant
    FROM sound_samples
)
GROUP BY ALL

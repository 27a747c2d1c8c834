-- Each terminal's median lag per day, and the median distance from it.
WITH days AS (
    SELECT terminal_id, epoch_ms(rtime)::DATE AS rtime_day, count(*) AS n_packets,
           list(rtime - list_max([e.time_ms FOR e IN entries])) AS lags
    FROM sound_packets
    WHERE terminal_id IS NOT NULL
    GROUP BY ALL
), medians AS (
    SELECT *, list_sort(lags)[(n_packets + 1) // 2] AS median_lag_ms FROM days
)
SELECT * EXCLUDE (lags),
       list_sort([abs(ms - median_lag_ms) FOR ms IN lags])[(n_packets + 1) // 2] AS spread_ms,
       CASE WHEN median_lag_ms < -5000 THEN 'ahead' WHEN median_lag_ms > 10000 THEN 'behind'
            ELSE 'ok' END AS verdict
FROM medians

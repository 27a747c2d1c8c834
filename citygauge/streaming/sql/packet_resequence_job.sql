-- Every sound packet: late, or numbered and released after a wait of ten seconds.
WITH judged AS (
    SELECT packet_id, sector, sensor_id, polled_ms,
           max(polled_ms) OVER (PARTITION BY sector, sensor_id ORDER BY packet_id) - polled_ms
               AS behind_ms
    FROM sound_packets
)
SELECT *,
       behind_ms > 10000 AS late,
       (SELECT min(r.packet_id) FROM judged AS r
        WHERE r.sector = p.sector AND r.sensor_id = p.sensor_id
          AND r.polled_ms > p.polled_ms + 10000 AND p.behind_ms <= 10000) AS released_by,
       if(behind_ms > 10000, NULL, row_number() OVER (
           PARTITION BY sector, sensor_id, behind_ms > 10000
           ORDER BY polled_ms, packet_id)) AS seq_no
FROM judged AS p

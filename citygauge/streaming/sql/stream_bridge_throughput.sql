-- Bridge traffic per topic and minute.
SELECT p.topic, p.polled_ms // 60000 * 60000 AS minute_ms, count(*) AS n_packets,
       count(*) - count(s.packet_id) AS n_unsound,
       coalesce(sum(len(s.entries)), 0)::BIGINT AS n_samples,
       max(s.polled_ms - s.rtime) AS max_queue_ms
FROM packets AS p
JOIN topic_routes AS r USING (topic)
LEFT JOIN sound_packets AS s USING (packet_id)
WHERE r.sector = 'bridge'
GROUP BY ALL

-- The sound packets with the settings, slots and status in force for them.
WITH lasting AS (
    SELECT *, CASE WHEN content IS NOT NULL THEN change_id END AS set_by
    FROM item_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY sector, sensor_id, item, changed_ms)
)
SELECT p.*,
       a.content::JSON AS settings,
       CASE WHEN p.sector = 'legacy' THEN json_extract(a.content, '$.alarmConfigs[*]')
            ELSE json_extract(b.content, '$[*]') END AS slots,
       c.content AS status,
       a.set_by AS settings_change_id, b.set_by AS slots_change_id, c.set_by AS status_change_id
FROM sound_packets AS p
ASOF LEFT JOIN (FROM lasting WHERE item = 'settings') AS a
    ON p.sector = a.sector AND p.sensor_id = a.sensor_id AND p.polled_ms >= a.changed_ms
ASOF LEFT JOIN (FROM lasting WHERE item = 'slots') AS b
    ON p.sector = b.sector AND p.sensor_id = b.sensor_id AND p.polled_ms >= b.changed_ms
ASOF LEFT JOIN (FROM lasting WHERE item = 'status') AS c
    ON p.sector = c.sector AND p.sensor_id = c.sensor_id AND p.polled_ms >= c.changed_ms

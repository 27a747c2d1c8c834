-- Validity intervals of every version of settings and slots.
SELECT change_id, item AS piece, sector, sensor_id,
       count(content) OVER along AS version_no,
       changed_ms AS valid_from_ms,
       lead(changed_ms) OVER along AS valid_to_ms,
       lead(if(content IS NULL, 'removed', 'replaced')) OVER along AS ended_by
FROM item_changes
WHERE item != 'status'
WINDOW along AS (PARTITION BY sector, sensor_id, item ORDER BY changed_ms, change_id)
QUALIFY content IS NOT NULL

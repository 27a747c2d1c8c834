-- Periods of one status per sensor.
WITH starts AS (
    SELECT *
    FROM item_changes
    WHERE item = 'status'
    QUALIFY content IS DISTINCT FROM
        lag(content) OVER (PARTITION BY sector, sensor_id ORDER BY changed_ms, change_id)
)
SELECT sector, sensor_id, change_id, content AS status, changed_ms AS valid_from_ms,
       lead(changed_ms) OVER (PARTITION BY sector, sensor_id ORDER BY changed_ms, change_id)
           AS valid_to_ms
FROM starts

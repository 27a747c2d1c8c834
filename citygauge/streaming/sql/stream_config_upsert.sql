-- The last change of each sensor's items.
SELECT sector, sensor_id, item, change_id, changed_ms, content IS NOT NULL AS is_live,
       CASE WHEN item = 'status' THEN content END AS status
FROM item_changes
WINDOW of_item AS (PARTITION BY sector, sensor_id, item)
QUALIFY row_number() OVER (of_item ORDER BY changed_ms DESC, change_id DESC) = 1
    AND count(content) OVER of_item > 0

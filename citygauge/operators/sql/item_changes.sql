-- What each change does to each sensor's settings, slots or status. Null content clears the item.
WITH mentions AS (
    SELECT sector, changed_ms, change_id,
           unnest(statuses) AS members, generate_subscripts(statuses, 1) AS place
    FROM parsed_changes
)
SELECT sector, node_name AS sensor_id, 'settings' AS item, changed_ms, change_id,
       settings::VARCHAR AS content
FROM parsed_changes
WHERE change_type = 'REMOVED' OR settings IS NOT NULL
UNION ALL
SELECT sector, node_name, 'slots', changed_ms, change_id, slots::VARCHAR
FROM parsed_changes
WHERE (change_type = 'REMOVED' OR slots IS NOT NULL) AND sector != 'legacy'
UNION ALL
SELECT sector, member.key, 'status', changed_ms, change_id, arg_max(member.value ->> '$', place)
FROM mentions, json_each(members) AS member
WHERE json_type(members) = 'OBJECT' AND member.type IN ('VARCHAR', 'BIGINT', 'UBIGINT')
GROUP BY ALL

-- Each change once, with the settings object, slot list and status list that it carries.
WITH bodies AS (
    SELECT DISTINCT *,
           CASE WHEN change_type IN ('ADDED', 'UPDATED')
                 AND json_type(TRY_CAST(body_json AS JSON)) = 'OBJECT'
                THEN TRY_CAST(body_json AS JSON) END AS body
    FROM config_changes
), members AS (
    SELECT *,
           CASE sector WHEN 'gas' THEN body -> 'gas_fixation'
                       WHEN 'bridge' THEN body -> 'bridge_dynamic'
                       WHEN 'water' THEN body -> 'sensorRangeValue'
                       WHEN 'legacy' THEN body END AS given,
           CASE WHEN sector IN ('water', 'heat', 'drain') THEN body -> 'statics' END AS listed
    FROM bodies
)
SELECT change_id, sector, node_name, change_type, changed_ms, body,
       CASE WHEN json_type(given) = 'OBJECT' THEN given END AS settings,
       CASE WHEN json_array_length(listed) > 0 THEN listed END AS slots,
       CASE WHEN sector IN ('heat', 'drain') AND json_type(listed) = 'ARRAY' THEN NULL
            WHEN json_type(given) = 'OBJECT' THEN NULL
            ELSE json_extract(body, '$.status[*]') END AS statuses
FROM members

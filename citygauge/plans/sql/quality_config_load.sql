-- One typed rule per location.
WITH listed AS (
    SELECT member.key AS location_id, qdoc_id, member.value -> 0 AS rule
    FROM quality_docs, json_each(TRY_CAST(body_json AS JSON)) AS member
    WHERE json_type(TRY_CAST(body_json AS JSON)) = 'OBJECT' AND json_type(rule) = 'OBJECT'
    QUALIFY qdoc_id = max(qdoc_id) OVER (PARTITION BY member.key)
), matched AS (
    SELECT *,
           regexp_extract(rule ->> 'range', '^ *(-?\d+(?:\.\d+)?) *, *(-?\d+(?:\.\d+)?) *$',
                          ['low', 'high']) AS limits,
           regexp_extract(rule -> 'frequency', '^"(\d{1,9})"$', 1) AS frequency
    FROM listed
)
SELECT location_id, qdoc_id, rule ->> 'bridgeid' AS bridge_id,
       rule ->> 'monitoringcode' AS monitoring_code, rule ->> 'equipmentname' AS equipment_name,
       TRY_CAST(limits.low AS DOUBLE) AS min_range, TRY_CAST(limits.high AS DOUBLE) AS max_range,
       nullif(TRY_CAST(frequency AS INT), 0) AS frequency_ms
FROM matched

-- What each put and delete does to the archive, in the order of their ids.
WITH written AS (
    SELECT *, NULL::BIGINT AS mutation_id FROM archive_cells
    UNION
    SELECT row_key, col_family, qualifier, version_ms, cell_value, mutation_id
    FROM cell_mutations
    WHERE kind = 'PUT' AND row_key || col_family || qualifier || cell_value IS NOT NULL
), fated AS (
    SELECT *,
           lag(cell_value) OVER in_turn AS value_before,
           lead(mutation_id) OVER in_turn AS next_put,
           (SELECT min(d.mutation_id) FROM cell_mutations AS d
            WHERE d.kind = 'DELETE' AND d.row_key = w.row_key AND d.version_ms >= w.version_ms
              AND (d.col_family IS NULL OR (d.col_family = w.col_family
                   AND coalesce(d.qualifier, w.qualifier) = w.qualifier))) AS first_delete
    FROM written AS w
    WINDOW in_turn AS (
        PARTITION BY row_key, col_family, qualifier, version_ms ORDER BY mutation_id NULLS FIRST)
)
SELECT mutation_id, row_key, col_family, qualifier, version_ms,
       CASE WHEN first_delete < mutation_id THEN 'masked'
            WHEN value_before IS NULL THEN 'added' ELSE 'replaced' END AS effect,
       if(effect = 'masked', NULL, value_before) AS old_value,
       if(effect = 'masked', NULL, cell_value) AS new_value
FROM fated
WHERE mutation_id IS NOT NULL
UNION ALL
SELECT first_delete, row_key, col_family, qualifier, version_ms, 'removed', cell_value, NULL
FROM fated
WHERE first_delete IS NOT NULL
  AND (mutation_id > first_delete) IS NOT TRUE AND (next_put < first_delete) IS NOT TRUE

-- The archive after all puts and deletes.
WITH written AS (
    SELECT *, NULL::BIGINT AS mutation_id FROM archive_cells
    UNION ALL
    SELECT row_key, col_family, qualifier, version_ms, cell_value, mutation_id
    FROM cell_mutations
    WHERE kind = 'PUT' AND row_key || col_family || qualifier || cell_value IS NOT NULL
)
SELECT *
FROM written AS w
WHERE NOT EXISTS (
    FROM cell_mutations AS d
    WHERE d.kind = 'DELETE' AND d.row_key = w.row_key AND d.version_ms >= w.version_ms
      AND (d.col_family IS NULL OR (
          d.col_family = w.col_family AND coalesce(d.qualifier, w.qualifier) = w.qualifier)))
QUALIFY row_number() OVER (
    PARTITION BY row_key, col_family, qualifier, version_ms
    ORDER BY mutation_id DESC NULLS LAST) = 1

-- The newest version of each cell that a point read addresses.
SELECT request_id, c.col_family, c.qualifier, row_key,
       max(version_ms) AS version_ms, arg_max(cell_value, version_ms) AS cell_value
FROM cell_requests AS r
JOIN archive_cells AS c USING (row_key)
WHERE kind = 'GET' AND (r.col_family IS NULL OR (
    r.col_family = c.col_family AND coalesce(r.qualifier, c.qualifier) = c.qualifier))
GROUP BY ALL

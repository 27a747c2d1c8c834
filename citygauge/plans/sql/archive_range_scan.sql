-- Every cell version in each scanned key range.
SELECT request_id, c.*
FROM cell_requests AS r
JOIN archive_cells AS c ON r.row_key <= c.row_key AND c.row_key < r.stop_key
WHERE kind = 'SCAN'

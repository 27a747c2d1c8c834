-- What each change did.
WITH counted AS (
    SELECT change_id, count(*) FILTER (item = 'status') AS n FROM item_changes GROUP BY change_id
)
SELECT change_id, sector, node_name,
       CASE WHEN change_type = 'REMOVED' THEN 'removed'
            WHEN change_type IN ('ADDED', 'UPDATED') AND body IS NULL THEN 'unreadable'
            WHEN n IS NOT NULL THEN 'applied'
            ELSE 'ignored' END AS effect,
       settings IS NOT NULL AS sets_settings, slots IS NOT NULL AS sets_slots,
       coalesce(n, 0) AS n_statuses
FROM parsed_changes
LEFT JOIN counted USING (change_id)

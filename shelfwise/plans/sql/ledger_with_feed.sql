-- The ledger, and the first delivery of each movement that it lacks.
FROM inventory_ledger
UNION ALL
SELECT * EXCLUDE (feed_id, received_at)
FROM ledger_feed
ANTI JOIN inventory_ledger USING (ledger_id)
WHERE ledger_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ledger_id ORDER BY received_at, feed_id) = 1

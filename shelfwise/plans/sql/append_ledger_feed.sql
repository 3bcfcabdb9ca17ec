SELECT
    feed_id,
    ledger_id,
    quantity_change,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN ledger_id IN (SELECT ledger_id FROM inventory_ledger)
            OR row_number() OVER (PARTITION BY ledger_id, fault ORDER BY received_at, feed_id) > 1
            THEN 'DUPLICATE_KEY'
        ELSE 'INSERTED'
    END AS outcome
FROM ${ledger_delivery_faults}

-- Each delivery of the ledger feed, with the first thing that is wrong with it by itself.
SELECT
    *,
    CASE
        WHEN ledger_id IS NULL THEN 'NULL_KEY'
        WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
            OR warehouse_id IS NOT NULL
                AND warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)
            THEN 'UNKNOWN_PARENT'
        WHEN length(rtrim(transaction_type, ' ')) > 50 THEN 'TOO_LONG'
    END AS fault
FROM (SELECT DISTINCT * FROM ledger_feed)

SELECT
    ledger_id,
    transaction_date,
    row_number() OVER (ORDER BY transaction_date NULLS FIRST, ledger_id) AS new_id
FROM inventory_ledger

SELECT
    ledger_id,
    order_id,
    order_date,
    upper(rtrim(transaction_type, ' ')) AS transaction_type,
    quantity_change,
    transaction_date
FROM inventory_ledger
JOIN (FROM store_orders WHERE upper(rtrim(status, ' ')) = 'RETURNED') ON reference_id = order_id

SELECT
    transaction_date::DATE AS transaction_day,
    upper(rtrim(transaction_type, ' ')) AS transaction_type,
    count(*) AS movement_count,
    sum(quantity_change)::BIGINT AS net_quantity
FROM inventory_ledger
WHERE transaction_day BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
GROUP BY 1, 2

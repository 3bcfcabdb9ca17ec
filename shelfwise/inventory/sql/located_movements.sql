-- Movements of known products at known warehouses, beside both.
SELECT *, upper(rtrim(transaction_type, ' ')) = 'SALE' AS is_sale, quantity_change::BIGINT AS units
FROM inventory_ledger
JOIN products USING (product_id)
JOIN warehouses USING (warehouse_id)

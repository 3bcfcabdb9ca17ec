-- Sales of known products, beside the product's catalogue entry.
SELECT *, upper(rtrim(category, ' ')) AS category_code, quantity_change::BIGINT AS units
FROM inventory_ledger
JOIN products USING (product_id)
WHERE upper(rtrim(transaction_type, ' ')) = 'SALE'

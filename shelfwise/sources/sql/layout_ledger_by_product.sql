SELECT
    product_id,
    sku,
    count(*) AS movement_count,
    count(DISTINCT warehouse_id) AS warehouse_count,
    sum(quantity_change)::BIGINT AS net_quantity
FROM inventory_ledger
JOIN products USING (product_id)
GROUP BY ALL

FROM (
    SELECT 'products', 'brand_id', product_id, brand_id
    FROM products ANTI JOIN brands USING (brand_id)
    UNION ALL SELECT 'products', 'supplier_id', product_id, supplier_id
    FROM products ANTI JOIN suppliers USING (supplier_id)
    UNION ALL SELECT 'store_orders', 'customer_id', order_id, customer_id
    FROM store_orders ANTI JOIN customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', order_item_id, order_id
    FROM order_items ANTI JOIN store_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', order_item_id, product_id
    FROM order_items ANTI JOIN products USING (product_id)
    UNION ALL SELECT 'inventory_ledger', 'warehouse_id', ledger_id, warehouse_id
    FROM inventory_ledger ANTI JOIN warehouses USING (warehouse_id)
    UNION ALL SELECT 'inventory_ledger', 'product_id', ledger_id, product_id
    FROM inventory_ledger ANTI JOIN products USING (product_id)
) AS orphans (table_name, column_name, row_id, missing_id)
WHERE missing_id IS NOT NULL

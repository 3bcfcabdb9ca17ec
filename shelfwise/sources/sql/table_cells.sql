-- Every cell of the eight tables, as text, with the key of its row.
WITH keyed (table_name, row_id, cells) AS (
    SELECT 'suppliers', supplier_id, to_json(suppliers) FROM suppliers
    UNION ALL SELECT 'brands', brand_id, to_json(brands) FROM brands
    UNION ALL SELECT 'warehouses', warehouse_id, to_json(warehouses) FROM warehouses
    UNION ALL SELECT 'customers', customer_id, to_json(customers) FROM customers
    UNION ALL SELECT 'products', product_id, to_json(products) FROM products
    UNION ALL SELECT 'store_orders', order_id, to_json(store_orders) FROM store_orders
    UNION ALL SELECT 'order_items', order_item_id, to_json(order_items) FROM order_items
    UNION ALL SELECT 'inventory_ledger', ledger_id, to_json(inventory_ledger) FROM inventory_ledger
), declared AS (
    SELECT DISTINCT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE table_name IN (
        'suppliers', 'brands', 'warehouses', 'customers',
        'products', 'store_orders', 'order_items', 'inventory_ledger'
    )
)
SELECT table_name, column_name, data_type, row_id, cells ->> column_name AS text
FROM declared
LEFT JOIN keyed USING (table_name)

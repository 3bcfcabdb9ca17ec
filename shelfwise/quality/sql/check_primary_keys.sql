SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'suppliers' AS table_name, supplier_id AS key_value FROM suppliers
    UNION ALL SELECT 'brands', brand_id FROM brands
    UNION ALL SELECT 'warehouses', warehouse_id FROM warehouses
    UNION ALL SELECT 'customers', customer_id FROM customers
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'store_orders', order_id FROM store_orders
    UNION ALL SELECT 'order_items', order_item_id FROM order_items
    UNION ALL SELECT 'order_items', order_item_id FROM (SELECT DISTINCT * FROM order_item_feed)
    UNION ALL SELECT 'inventory_ledger', ledger_id FROM inventory_ledger
    UNION ALL SELECT 'inventory_ledger', ledger_id FROM (SELECT DISTINCT * FROM ledger_feed)
)
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1

WITH texts (table_name, row_id, column_name, text) AS (
    SELECT 'suppliers', supplier_id, name, value FROM (UNPIVOT suppliers ON supplier_name, country)
    UNION ALL SELECT 'brands', brand_id, name, value
    FROM (UNPIVOT brands ON brand_name, target_audience)
    UNION ALL SELECT 'warehouses', warehouse_id, name, value
    FROM (UNPIVOT warehouses ON location_name, city, warehouse_type)
    UNION ALL SELECT 'customers', customer_id, name, value
    FROM (UNPIVOT customers ON first_name, last_name, segment)
    UNION ALL SELECT 'products', product_id, name, value
    FROM (UNPIVOT products ON sku, product_name, category)
    UNION ALL SELECT 'store_orders', order_id, 'status', status FROM store_orders
    UNION ALL SELECT 'inventory_ledger', ledger_id, 'transaction_type', transaction_type
    FROM inventory_ledger
    UNION ALL SELECT DISTINCT 'product_feed', feed_id, name, value
    FROM (UNPIVOT product_feed ON sku, product_name, category)
)
SELECT table_name, column_name, row_id, 'TOO_LONG' AS problem
FROM texts
WHERE length(rtrim(text, ' ')) > CASE
    WHEN column_name IN ('supplier_name', 'product_name') THEN 100
    WHEN column_name = 'sku' THEN 30
    WHEN column_name IN ('warehouse_type', 'segment', 'status') THEN 20
    ELSE 50
END
UNION ALL
SELECT 'product_feed', column_name, feed_id, problem
FROM ${typed_numbers}
WHERE problem IS NOT NULL

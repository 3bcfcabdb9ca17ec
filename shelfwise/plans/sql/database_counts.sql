-- The rows that a checked database holds in each table, and in each report made from it.
WITH good_suppliers AS (
    FROM suppliers
    WHERE (length(rtrim(supplier_name, ' ')) > 100 OR length(rtrim(country, ' ')) > 50) IS NOT TRUE
), good_brands AS (
    FROM brands
    WHERE greatest(length(rtrim(brand_name, ' ')), length(rtrim(target_audience, ' ')), 0) <= 50
), good_warehouses AS (
    FROM warehouses
    WHERE greatest(length(rtrim(location_name, ' ')), length(rtrim(city, ' ')), 0) <= 50
        AND (length(rtrim(warehouse_type, ' ')) > 20) IS NOT TRUE
), good_customers AS (
    FROM customers
    WHERE greatest(length(rtrim(first_name, ' ')), length(rtrim(last_name, ' ')), 0) <= 50
        AND (length(rtrim(segment, ' ')) > 20) IS NOT TRUE
), good_products AS (
    FROM (FROM products QUALIFY product_id = min(product_id) OVER (PARTITION BY sku))
    WHERE (brand_id IS NULL OR brand_id IN (SELECT brand_id FROM good_brands))
        AND (supplier_id IS NULL OR supplier_id IN (SELECT supplier_id FROM good_suppliers))
        AND (
            length(rtrim(sku, ' ')) > 30 OR length(rtrim(product_name, ' ')) > 100
            OR length(rtrim(category, ' ')) > 50 OR least(unit_cost, unit_price) < 0
        ) IS NOT TRUE
), good_store_orders AS (
    FROM store_orders
    WHERE (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM good_customers))
        AND (length(rtrim(status, ' ')) > 20) IS NOT TRUE
), good_order_items AS (
    FROM order_items
    WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM good_store_orders))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM good_products))
        AND (quantity <= 0) IS NOT TRUE
), good_inventory_ledger AS (
    FROM inventory_ledger
    WHERE (warehouse_id IS NULL OR warehouse_id IN (SELECT warehouse_id FROM good_warehouses))
        AND (product_id IS NULL OR product_id IN (SELECT product_id FROM good_products))
        AND (length(rtrim(transaction_type, ' ')) > 50) IS NOT TRUE
)
SELECT 'table' AS kind, *
FROM (
    SELECT 'suppliers' AS name, count(*) AS row_count FROM good_suppliers
    UNION ALL SELECT 'brands', count(*) FROM good_brands
    UNION ALL SELECT 'warehouses', count(*) FROM good_warehouses
    UNION ALL SELECT 'customers', count(*) FROM good_customers
    UNION ALL SELECT 'products', count(*) FROM good_products
    UNION ALL SELECT 'store_orders', count(*) FROM good_store_orders
    UNION ALL SELECT 'order_items', count(*) FROM good_order_items
    UNION ALL SELECT 'inventory_ledger', count(*) FROM good_inventory_ledger
)
UNION ALL
SELECT 'report', report_name, row_count
FROM (
    WITH suppliers AS (FROM good_suppliers), warehouses AS (FROM good_warehouses),
        customers AS (FROM good_customers), products AS (FROM good_products),
        store_orders AS (FROM good_store_orders), order_items AS (FROM good_order_items),
        inventory_ledger AS (FROM good_inventory_ledger)
    SELECT report_name, row_count FROM ${register_views}
    UNION ALL SELECT 'class_a_products', count(*) FROM ${class_a_products}
)

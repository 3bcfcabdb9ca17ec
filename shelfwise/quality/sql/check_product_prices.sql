SELECT product_id, sku, unit_cost, unit_price
FROM products
WHERE least(unit_cost, unit_price) < 0

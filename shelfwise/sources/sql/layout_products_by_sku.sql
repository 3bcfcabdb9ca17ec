SELECT sku, product_id, product_name, unit_price
FROM (SELECT DISTINCT sku FROM product_feed WHERE sku IS NOT NULL)
LEFT JOIN products USING (sku)

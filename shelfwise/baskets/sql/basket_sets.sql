-- Each order's distinct known products.
SELECT DISTINCT order_id, product_id
FROM order_items
SEMI JOIN products USING (product_id)
WHERE order_id IS NOT NULL

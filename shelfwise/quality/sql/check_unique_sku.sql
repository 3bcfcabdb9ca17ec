SELECT
    sku,
    count(*) AS product_count,
    min(product_id) AS first_product_id,
    max(product_id) AS last_product_id
FROM products
GROUP BY sku
HAVING product_count > 1

WITH winners AS (
    FROM ${valid_price_lists}
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY received_at DESC, feed_id DESC) = 1
)
SELECT *, 'KEPT' AS origin FROM products ANTI JOIN winners USING (sku)
UNION ALL
SELECT product_id, winners.* EXCLUDE (received_at, feed_id), 'UPDATED'
FROM products
JOIN winners USING (sku)
UNION ALL
SELECT
    (SELECT coalesce(max(product_id), 0) FROM products)
        + row_number() OVER (ORDER BY received_at, feed_id),
    * EXCLUDE (received_at, feed_id),
    'INSERTED'
FROM winners
ANTI JOIN products USING (sku)

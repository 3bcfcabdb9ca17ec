WITH screened AS (
    SELECT
        *,
        CASE
            WHEN order_item_id IS NULL THEN 'NULL_KEY'
            WHEN order_id IS NOT NULL AND order_id NOT IN (
                SELECT order_id FROM store_orders
                UNION SELECT order_id FROM order_feed WHERE order_id IS NOT NULL
            ) THEN 'UNKNOWN_ORDER'
            WHEN product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
                THEN 'UNKNOWN_PRODUCT'
            WHEN quantity <= 0 THEN 'BAD_QUANTITY'
        END AS fault
    FROM (SELECT DISTINCT * FROM order_item_feed)
)
SELECT
    feed_id,
    order_item_id,
    order_id,
    quantity,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN order_item_id IN (SELECT order_item_id FROM order_items)
            OR row_number() OVER arrivals > 1
            THEN 'DUPLICATE_KEY'
        ELSE 'INSERTED'
    END AS outcome
FROM screened
WINDOW arrivals AS (PARTITION BY order_item_id, fault ORDER BY received_at, feed_id)

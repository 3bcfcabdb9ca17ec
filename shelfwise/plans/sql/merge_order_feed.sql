WITH winners AS (
    SELECT * EXCLUDE (feed_id, received_at, changed_at)
    FROM order_feed
    WHERE order_id IS NOT NULL
        AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
        AND (length(rtrim(status, ' ')) > 20) IS NOT TRUE
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC
    ) = 1
)
SELECT * REPLACE (upper(rtrim(status, ' ')) AS status)
FROM (
    SELECT *, 'KEPT' AS origin FROM store_orders ANTI JOIN winners USING (order_id)
    UNION ALL SELECT *, 'UPDATED' FROM winners SEMI JOIN store_orders USING (order_id)
    UNION ALL SELECT *, 'INSERTED' FROM winners ANTI JOIN store_orders USING (order_id)
)

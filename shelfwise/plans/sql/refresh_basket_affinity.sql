WITH all_lines AS (
    FROM order_items
    UNION ALL
    SELECT * EXCLUDE (feed_id, received_at)
    FROM order_item_feed
    ANTI JOIN order_items USING (order_item_id)
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY received_at, feed_id) = 1
)
SELECT
    product_a,
    product_b,
    fresh.frequency,
    fresh.frequency - coalesce(stale.frequency, 0) AS added
FROM (WITH order_items AS (FROM all_lines) FROM ${line_pairs}) AS fresh
LEFT JOIN ${line_pairs} AS stale USING (product_a, product_b)
WHERE product_a < product_b

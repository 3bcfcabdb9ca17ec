-- The orders that the returns model scores, with everything but the probability.
SELECT
    order_id,
    count(order_item_id) AS line_count,
    upper(rtrim(status, ' ')) = 'RETURNED' AS was_returned
FROM ${standing_orders}
LEFT JOIN order_items USING (order_id)
WHERE order_date >= TIMESTAMP '2023-10-01'
GROUP BY ALL

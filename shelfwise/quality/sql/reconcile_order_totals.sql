SELECT
    order_id,
    total_amount,
    count(order_item_id) AS line_count,
    coalesce(sum(quantity::BIGINT * final_price), 0)::DECIMAL(18, 2) AS lines_amount,
    (total_amount - lines_amount)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN line_count = 0 THEN 'NO_LINES'
        WHEN total_amount IS NULL THEN 'NO_TOTAL'
        WHEN bool_or(quantity IS NULL OR final_price IS NULL) THEN 'INCOMPLETE_LINES'
        WHEN difference <> 0 THEN 'MISMATCH'
    END AS problem
FROM store_orders
LEFT JOIN order_items USING (order_id)
GROUP BY order_id, total_amount
HAVING problem IS NOT NULL

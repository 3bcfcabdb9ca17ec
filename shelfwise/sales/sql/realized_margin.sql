WITH totals AS (
    SELECT
        product_id,
        sum(quantity)::BIGINT AS units_sold,
        sum(quantity::BIGINT * unit_price)::DECIMAL(18, 2) AS list_revenue,
        sum(quantity::BIGINT * final_price)::DECIMAL(18, 2) AS paid_revenue,
        sum(quantity::BIGINT * (final_price - unit_cost))::DECIMAL(18, 2) AS profit,
        count(*) FILTER (final_price < unit_cost) AS lines_below_cost
    FROM order_items
    JOIN ${standing_orders} USING (order_id)
    JOIN products USING (product_id)
    WHERE quantity > 0 AND final_price + unit_price + unit_cost IS NOT NULL
    GROUP BY product_id
)
SELECT
    * EXCLUDE (lines_below_cost),
    $percent(list_revenue - paid_revenue, list_revenue) AS discount_percent,
    $percent(profit, paid_revenue) AS margin_percent,
    lines_below_cost
FROM totals

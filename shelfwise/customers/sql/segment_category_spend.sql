WITH cells AS (
    SELECT
        customer_segment,
        upper(rtrim(category, ' ')) AS category,
        count(DISTINCT customer_id) AS buyer_count,
        count(DISTINCT order_id) AS order_count,
        coalesce(sum(quantity), 0)::BIGINT AS units,
        coalesce(sum(quantity::BIGINT * final_price), 0)::DECIMAL(18, 2) AS spend
    FROM ${customer_segments}
    JOIN ${standing_orders} USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN products USING (product_id)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (segment_spend), $percent(spend, segment_spend) AS share_percent
FROM (SELECT *, sum(spend) OVER (PARTITION BY customer_segment) AS segment_spend FROM cells)

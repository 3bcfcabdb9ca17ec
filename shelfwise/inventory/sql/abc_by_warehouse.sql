WITH revenues AS (
    SELECT warehouse_id, product_id, (-sum(units * unit_price))::DECIMAL(18, 2) AS revenue
    FROM ${located_movements}
    WHERE is_sale AND units IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY ALL
)
SELECT
    warehouse_id,
    product_id,
    revenue,
    $percent(running, total) AS cumulative_share,
    CASE
        WHEN total = 0 OR sign(total) * (100 * running - 95 * total) > 0 THEN 'C'
        WHEN sign(total) * (100 * running - 80 * total) > 0 THEN 'B'
        ELSE 'A'
    END AS abc_class
FROM (
    SELECT
        *,
        sum(revenue) OVER (PARTITION BY warehouse_id) AS total,
        sum(revenue) OVER (PARTITION BY warehouse_id ORDER BY revenue DESC) AS running
    FROM revenues
)

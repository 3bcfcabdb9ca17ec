WITH revenues AS (
    SELECT product_name, (-sum(units * unit_price))::DECIMAL(18, 2) AS revenue
    FROM ${priced_sales}
    GROUP BY ALL
)
SELECT
    product_name,
    revenue,
    $percent(revenue, total) AS share_percent,
    $percent(running, total) AS cumulative_share,
    CASE
        WHEN coalesce(total, 0) = 0 OR sign(total) * (100 * running - 95 * total) > 0 THEN 'C'
        WHEN sign(total) * (100 * running - 80 * total) > 0 THEN 'B'
        ELSE 'A'
    END AS abc_class
FROM (
    SELECT
        *,
        (SELECT sum(revenue) FROM revenues) AS total,
        sum(revenue) OVER (ORDER BY revenue DESC NULLS LAST RANGE UNBOUNDED PRECEDING) AS running
    FROM revenues
)

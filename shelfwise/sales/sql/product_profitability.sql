SELECT
    category,
    product_name,
    abs(net)::BIGINT AS units_sold,
    (gross * unit_price)::DECIMAL(18, 2) AS total_revenue,
    (gross * unit_cost)::DECIMAL(18, 2) AS total_cost,
    (total_revenue - total_cost)::DECIMAL(18, 2) AS total_profit,
    $percent(unit_price - unit_cost, unit_price) AS margin_percent
FROM (
    SELECT
        category, product_name, unit_price, unit_cost, sum(units) AS net, sum(abs(units)) AS gross
    FROM ${priced_sales}
    GROUP BY ALL
)
WHERE units_sold > 10

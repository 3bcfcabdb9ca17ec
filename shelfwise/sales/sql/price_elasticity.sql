SELECT
    category,
    count(*) AS line_count,
    if(count(*) >= 30 AND var_pop(x) >= 1e-6, regr_slope(y, x), NULL) AS elasticity,
    avg(y) - elasticity * avg(x) AS intercept
FROM (
    SELECT
        upper(rtrim(category, ' ')) AS category,
        ln(final_price / unit_price) AS x,
        ln(quantity) AS y
    FROM order_items
    JOIN ${standing_orders} USING (order_id)
    JOIN products USING (product_id)
    WHERE quantity > 0 AND final_price > 0 AND unit_price > 0
)
GROUP BY category

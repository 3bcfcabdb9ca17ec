WITH rated AS (
    SELECT *, sum(returned) OVER alike / nullif(sum(sold) OVER alike, 0) AS rate
    FROM products
    LEFT JOIN ${product_returns} USING (product_id)
    WINDOW alike AS (PARTITION BY upper(rtrim(category, ' ')))
)
SELECT
    supplier_id,
    supplier_name,
    count(product_id) AS product_count,
    coalesce(sum(sold), 0)::BIGINT AS units_sold,
    coalesce(sum(returned), 0)::BIGINT AS units_returned,
    coalesce(sum((sold - returned) * (unit_price - unit_cost)), 0)::DECIMAL(18, 2) AS net_profit,
    coalesce(sum(sold * rate), 0) AS expected_returns
FROM suppliers
LEFT JOIN rated USING (supplier_id)
GROUP BY ALL

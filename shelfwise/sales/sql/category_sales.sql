-- Sales per category and product name in 2023, up to the start of its last day.
SELECT
    category_code AS category,
    product_name,
    sum(abs(units))::BIGINT AS total_units_sold,
    sum(abs(units) * unit_price)::DECIMAL(18, 2) AS total_revenue
FROM ${priced_sales}
WHERE transaction_date >= TIMESTAMP '2023-01-01' AND transaction_date <= TIMESTAMP '2023-12-31'
GROUP BY category_code, product_name

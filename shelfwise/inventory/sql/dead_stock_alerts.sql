WITH holdings AS (
    SELECT
        product_name,
        category,
        location_name,
        unit_cost,
        sum(units)::BIGINT AS stock,
        max(transaction_date)::DATE AS last_moved,
        count(*) FILTER (is_sale AND transaction_date >= TIMESTAMP '2023-10-02 12:00:00')
            AS recent_sales
    FROM ${located_movements}
    GROUP BY ALL
)
SELECT
    product_name,
    category,
    location_name,
    stock AS current_stock_quantity,
    (stock * unit_cost)::DECIMAL(18, 2) AS frozen_cash_value,
    (DATE '2023-12-31' - last_moved)::INT AS days_since_last_movement
FROM holdings
WHERE stock > 0 AND recent_sales = 0

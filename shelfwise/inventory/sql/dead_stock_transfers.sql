WITH positions AS (
    SELECT
        warehouse_id,
        product_id,
        unit_cost,
        sum(units)::BIGINT AS stock_quantity,
        sum(coalesce(abs(units), 0))
            FILTER (is_sale AND transaction_date >= TIMESTAMP '2023-10-02 12:00:00') AS recent
    FROM ${located_movements}
    GROUP BY ALL
), targets AS (
    SELECT DISTINCT ON (product_id)
        product_id, warehouse_id AS target_warehouse_id, recent::BIGINT AS target_units_sold
    FROM positions
    WHERE recent IS NOT NULL
    ORDER BY recent DESC, warehouse_id
)
SELECT
    warehouse_id,
    product_id,
    stock_quantity,
    (stock_quantity * unit_cost)::DECIMAL(18, 2) AS frozen_cash_value,
    target_warehouse_id,
    target_units_sold
FROM positions
LEFT JOIN targets USING (product_id)
WHERE stock_quantity > 0 AND recent IS NULL

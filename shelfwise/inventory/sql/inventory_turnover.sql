WITH changes AS (
    SELECT
        warehouse_id,
        product_id,
        greatest(transaction_date::DATE, DATE '2023-01-01') AS on_day,
        sum(units) AS change,
        sum(abs(units)) FILTER (is_sale AND year(transaction_date) = 2023) AS sold
    FROM ${located_movements}
    WHERE transaction_date < TIMESTAMP '2024-01-01' AND units IS NOT NULL AND unit_cost IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT *, DATE '2023-01-01' + unnest(range(365))::INT AS on_day
    FROM (SELECT DISTINCT warehouse_id, product_id FROM changes)
), closings AS (
    SELECT *, sum(change) OVER (PARTITION BY warehouse_id, product_id ORDER BY on_day) AS balance
    FROM calendar
    LEFT JOIN changes USING (warehouse_id, product_id, on_day)
)
SELECT
    * EXCLUDE (value_days),
    $ratio(value_days, 365) AS avg_stock_value,
    $ratio(cogs * 365, value_days) AS turnover
FROM (
    SELECT
        warehouse_id,
        upper(rtrim(category, ' ')) AS category,
        coalesce(sum(sold * unit_cost), 0)::DECIMAL(18, 2) AS cogs,
        sum(greatest(balance, 0) * unit_cost) AS value_days
    FROM closings
    JOIN products USING (product_id)
    GROUP BY 1, 2
)

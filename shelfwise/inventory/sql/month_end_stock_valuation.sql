WITH month_ends AS (
    SELECT last_day(DATE '2022-01-01' + to_months(n::INT)) AS month_end FROM range(24) AS months (n)
), balances AS (
    SELECT month_end, warehouse_id, product_id, unit_cost, sum(units)::BIGINT AS balance
    FROM ${located_movements}
    JOIN month_ends ON transaction_date::DATE <= month_end
    GROUP BY ALL
)
SELECT
    month_end,
    warehouse_id,
    count(*) AS products_in_stock,
    sum(balance)::BIGINT AS stock_quantity,
    sum(balance * unit_cost)::DECIMAL(18, 2) AS stock_value
FROM balances
WHERE balance > 0
GROUP BY ALL

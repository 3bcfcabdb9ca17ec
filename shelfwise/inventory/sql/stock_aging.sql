WITH movements AS (
    SELECT
        *,
        (DATE '2023-12-31' - transaction_date::DATE)::INT AS age,
        sum(units) OVER (PARTITION BY warehouse_id, product_id) AS stock
    FROM ${located_movements}
    WHERE transaction_date <= TIMESTAMP '2023-12-31 12:00:00'
), inflows AS (
    SELECT *, least(units, stock + units - sum(units) OVER newest_first) AS held
    FROM movements
    WHERE units > 0
    WINDOW newest_first AS (PARTITION BY warehouse_id, product_id ORDER BY age, ledger_id)
)
SELECT
    warehouse_id,
    product_id,
    stock::BIGINT AS stock_quantity,
    sum(if(age <= 30, held, 0))::BIGINT AS units_0_30,
    sum(if(age BETWEEN 31 AND 90, held, 0))::BIGINT AS units_31_90,
    sum(if(age BETWEEN 91 AND 180, held, 0))::BIGINT AS units_91_180,
    sum(if(age > 180, held, 0))::BIGINT AS units_over_180,
    max(age) AS oldest_days,
    sum(if(age > 90, held, 0) * unit_cost)::DECIMAL(18, 2) AS aged_value
FROM inflows
WHERE held > 0
GROUP BY ALL

SELECT * EXCLUDE (unit_cost), (historical_quantity * unit_cost)::DECIMAL(18, 2) AS historical_value
FROM (
    SELECT location_name, product_name, sku, unit_cost, sum(units)::BIGINT AS historical_quantity
    FROM ${located_movements}
    WHERE transaction_date <= TIMESTAMP '2023-12-31 12:00:00'
    GROUP BY ALL
)
WHERE historical_quantity > 0

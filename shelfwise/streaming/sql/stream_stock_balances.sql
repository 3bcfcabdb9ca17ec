SELECT
    warehouse_id,
    product_id,
    coalesce(sum(units), 0)::BIGINT AS on_hand,
    (on_hand * unit_cost)::DECIMAL(18, 2) AS stock_value,
    count(*) AS movement_count,
    max(transaction_date) AS last_movement_at
FROM ${located_movements}
GROUP BY warehouse_id, product_id, unit_cost

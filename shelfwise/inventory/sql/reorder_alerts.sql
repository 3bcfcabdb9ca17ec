WITH positions AS (
    SELECT
        warehouse_id,
        product_id,
        supplier_id,
        lead_time_days,
        sum(units)::BIGINT AS on_hand,
        sum(abs(units)) FILTER (is_sale AND transaction_date >= '2023-10-02 12:00:00')::BIGINT
            AS sold_90d
    FROM ${located_movements}
    JOIN suppliers USING (supplier_id)
    WHERE transaction_date <= TIMESTAMP '2023-12-31 12:00:00' AND lead_time_days > 0
    GROUP BY ALL
)
SELECT
    * EXCLUDE (lead_time_days),
    (sold_90d * lead_time_days + 89) // 90 AS lead_time_demand,
    lead_time_demand - on_hand AS shortfall
FROM positions
WHERE sold_90d > 0 AND on_hand < lead_time_demand

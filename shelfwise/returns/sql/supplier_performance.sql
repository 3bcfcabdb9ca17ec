SELECT
    *,
    (100 * $ratio(total_units_returned, total_units_sold))::DECIMAL(18, 2) AS return_rate_percent
FROM (
    SELECT
        supplier_name,
        count(*) AS products_supplied,
        abs(sum(net_sold))::BIGINT AS total_units_sold,
        sum(returned)::BIGINT AS total_units_returned
    FROM ${product_returns}
    JOIN products USING (product_id)
    JOIN suppliers USING (supplier_id)
    GROUP BY ALL
)
WHERE total_units_sold > 50

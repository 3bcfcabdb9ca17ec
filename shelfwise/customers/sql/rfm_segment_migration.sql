WITH all_orders AS (
    FROM store_orders
), earlier AS (
    WITH store_orders AS (FROM all_orders WHERE order_date <= TIMESTAMP '2023-06-30 12:00:00')
    FROM ${customer_segments}
), later AS (
    WITH store_orders AS (FROM all_orders WHERE order_date <= TIMESTAMP '2023-12-31 12:00:00')
    FROM ${customer_segments}
)
SELECT
    coalesce(earlier.customer_segment, 'NEW') AS from_segment,
    later.customer_segment AS to_segment,
    count(*) AS customer_count,
    sum(coalesce(later.monetary_total, 0) - coalesce(earlier.monetary_total, 0))::DECIMAL(18, 2)
        AS spend_change
FROM later
LEFT JOIN earlier USING (customer_id)
GROUP BY ALL

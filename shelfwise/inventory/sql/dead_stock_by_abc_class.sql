SELECT
    location_name,
    coalesce(abc_class, 'UNSOLD') AS abc_class,
    count(*) AS alert_count,
    sum(current_stock_quantity)::BIGINT AS stock_quantity,
    sum(frozen_cash_value)::DECIMAL(18, 2) AS frozen_cash_value
FROM ${dead_stock_alerts} AS alerts
LEFT JOIN ${abc_classification} AS classes
    ON alerts.product_name IS NOT DISTINCT FROM classes.product_name
GROUP BY 1, 2

WITH reports AS (
    SELECT name AS output_name, row_count FROM ${database_counts} WHERE kind = 'report'
)
FROM reports
UNION ALL SELECT 'customers_by_spend', row_count
FROM reports WHERE output_name = 'customer_rfm'
UNION ALL SELECT 'dead_stock_by_value', row_count
FROM reports WHERE output_name = 'dead_stock_alerts'
UNION ALL SELECT 'top_basket_pairs', least(row_count, 10)
FROM reports WHERE output_name = 'basket_affinity'

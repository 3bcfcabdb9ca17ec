FROM (
    SELECT 'stock_valuation', 5, count(*) FROM ${stock_valuation}
    UNION ALL SELECT 'customer_rfm', 6, count(*) FROM ${customer_rfm}
    UNION ALL SELECT 'supplier_performance', 5, count(*) FROM ${supplier_performance}
    UNION ALL SELECT 'returned_orders_log', 6, count(*) FROM ${returned_orders_log}
    UNION ALL SELECT 'basket_affinity', 3, count(*) FROM ${basket_affinity}
    UNION ALL SELECT 'product_profitability', 7, count(*) FROM ${product_profitability}
    UNION ALL SELECT 'daily_sales_trends', 4, count(*) FROM ${daily_sales_trends}
    UNION ALL SELECT 'daily_business_kpis', 8, count(*) FROM ${daily_business_kpis}
    UNION ALL SELECT 'abc_classification', 5, count(*) FROM ${abc_classification}
    UNION ALL SELECT 'monthly_sales_growth', 5, count(*) FROM ${monthly_sales_growth}
    UNION ALL SELECT 'dead_stock_alerts', 6, count(*) FROM ${dead_stock_alerts}
    UNION ALL SELECT 'category_performance', 3, count(*) FROM ${category_performance}
) AS reports (report_name, column_count, row_count)
